"""Near-duplicate documents by MinHash signatures.

1. Every document becomes its set of word shingles, and the set a signature:
   the minima of many universal hash functions.  Documents with equal sets
   form one class, represented by its smallest ``doc_id``.
2. Signatures are cut into bands.  Representatives that agree in a band share
   a bucket, and each is paired with the bucket's smallest member, so a bucket
   of n members gives n - 1 pairs.
3. Pairs whose signatures agree often enough are confirmed on the full sets.
   Connected components of the confirmed links follow by alternating
   large-star and small-star steps.
4. Where a bucket still holds several components, the members of different
   components are compared as well, so no link is lost because two documents
   were paired with a third one only.  A task compares two blocks of bounded
   size: first short sketches, then the full sets of the documents whose
   sketches are close to another's.  One link is reported for each document
   and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.components import connected_components
from tallyrank.llm.tables import corpus_table, written
from tallyrank.llm.words import as_bytes, hash_sequences, hash_words, mix, runs

BANDS, ROWS = 25, 5
#: Members of one bucket in each of the two blocks that are compared at a time.
BLOCK = 1024
#: Hash functions that give one bit each to a sketch.
SKETCH_BITS = 1024

_random = np.random.default_rng(7)
_FACTORS = (_random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_ROW_FACTORS = _random.integers(1, 2**63, ROWS).astype(np.uint64) | np.uint64(1)
_BIT_FACTORS = (_random.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32) | np.uint32(1))[:, None]
_BIT_OFFSETS = _random.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32)[:, None]


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct shingle hashes of each document of a batch, with its row."""
    texts = as_bytes(batch.column("text"))
    for low, high in runs(texts):
        hashes, bounds = hash_words(texts[low:high], fold_case=True)
        shingles = hash_sequences(hashes, words)
        for i in range(high - low):
            first, last = int(bounds[i]), int(bounds[i + 1])
            if last - first >= words:
                own = shingles[first:last - words + 1]
            else:
                own = hash_sequences(hashes[first:last], last - first) if last > first else shingles[:0]
            yield low + i, np.unique(own)


def minima(shingles: np.ndarray, factors: np.ndarray = _FACTORS, offsets: np.ndarray = _OFFSETS) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    step = 128_000 // len(factors)
    for at in range(0, len(values), step):  # a block of products stays in the processor's cache
        np.minimum(least, (factors * values[at:at + step] + offsets).min(axis=1), out=least)
    return least


def sketch_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of many minima: equal for equal minima and for half of the others."""
    mixed = minima(shingles, _BIT_FACTORS, _BIT_OFFSETS) * np.uint32(0x9E3779B1)
    return np.packbits(mixed >> np.uint32(31) > 0)


def _most_different_bits(percent: int) -> int:
    """Bits in which the sketches of two similar sets differ, and 5 standard deviations."""
    p = (1 - percent / 100) / 2
    return int(SKETCH_BITS * p + 5 * (SKETCH_BITS * p * (1 - p)) ** 0.5) + 1


def _bands(least: np.ndarray) -> np.ndarray:
    """The bucket of each band, for one signature or a table of them."""
    rows = least.reshape(*least.shape[:-1], BANDS, ROWS).astype(np.uint64) * _ROW_FACTORS
    return mix(rows.sum(axis=-1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for _, own in _shingle_sets(batch, words):
                sizes.append(len(own))
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bands.append(_bands(minima(own)) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id, signature, shingles`` of the documents in ``ids``."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own for _, own in _shingle_sets(batch, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([minima(own).tobytes() for own in sets], pa.binary()),
                 pa.array([np.sort(own.view(np.int64)) for own in sets], pa.list_(pa.int64()))],
                ["doc_id", "signature", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(ids.select("doc_id"), "doc_id", "left_semi")
    return wanted.mapInArrow(full, "doc_id long, signature binary, shingles array<long>").dropDuplicates(["doc_id"])


def _least_agreement(percent: int) -> int:
    """Signature places in which two similar sets agree, less 4 standard deviations."""
    n, p = BANDS * ROWS, percent / 100
    return max(1, int(n * p - 4 * (n * p * (1 - p)) ** 0.5))


def _agreeing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose signatures agree as often as those of similar sets do."""
    least = _least_agreement(percent)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32)
                               .reshape(batch.num_rows, -1) for c in ("sa", "sb"))
                same = pa.array((left == right).sum(axis=1) >= least)
                yield batch.select(["a", "b"]).filter(same)

    side = lambda end: sets.select(F.col("doc_id").alias(end), F.col("signature").alias(f"s{end}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb").mapInArrow(
        agree, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""
    side = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"x{end}"))
    shared = F.size(F.array_intersect("xa", "xb")).cast("long")
    union = F.size("xa").cast("long") + F.size("xb") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * shared >= percent * union).select("a", "b")


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share at least ``percent`` of their union with ``one`` (sorted, not empty)."""
    sizes = np.array([len(x) for x in others])
    values = np.concatenate(others)
    there = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(there.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt to pairs of blocks.

    ``placed`` has ``bucket, doc_id, component, main``; ``main`` is the component
    of the bucket's smallest member.  Blocks of that component are numbered from
    zero and those of all others below zero.  Every block of others (``guests``)
    meets every other block (``hosts``) and itself once, so a pair of blocks has
    about twice ``BLOCK`` members at most, however large the bucket is.
    """
    settled = F.col("component") == F.col("main")
    open_buckets = (placed.groupBy("bucket")
                    .agg(F.count_if(settled).alias("n_main"), F.count_if(~settled).alias("n_other"))
                    # the smallest member has met all others: one other member leaves nothing to compare
                    .where("n_other > 0 and n_main + n_other > 2"))
    spread = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / BLOCK)).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), spread(n)).cast("int")
    each = lambda n, to: F.transform(F.sequence(F.lit(0), spread(n) - 1), to)
    pair = lambda hosts, guests, guest: F.struct(hosts.cast("int").alias("hosts"), guests.cast("int").alias("guests"),
                                                 guest.alias("guest"))
    as_main = each("n_other", lambda k: pair(own("n_main"), -1 - k, F.lit(False)))
    as_other = F.concat(each("n_main", lambda k: pair(k, -1 - own("n_other"), F.lit(True))),
                        each("n_other", lambda k: pair(-1 - F.least(k, own("n_other")), -1 - F.greatest(k, own("n_other")),
                                                       k < own("n_other"))))
    return (placed.join(open_buckets, "bucket")
            .select("bucket", "doc_id", "component", F.explode(F.when(settled, as_main).otherwise(as_other)).alias("to"))
            .select("bucket", "to.hosts", "to.guests", "to.guest", "doc_id", "component"))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the guests and of the hosts; a block that meets itself is both."""
    guest = table.column("guest").to_numpy()
    hosts = np.flatnonzero(~guest)
    alone = table.column("hosts")[0].as_py() == table.column("guests")[0].as_py()
    return hosts if alone else np.flatnonzero(guest), hosts


def _across_components(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components.

    Two members are compared in the bucket of the first band in which they agree.
    """
    least, most = _least_agreement(percent), _most_different_bits(percent)
    of = components.select(F.col("node").alias("doc_id"), "component")
    placed = (members.join(of, "doc_id", "left")
              .select("bucket", "doc_id", "center", F.coalesce("component", "doc_id").alias("component")))
    centers = of.select(F.col("doc_id").alias("center"), F.col("component").alias("main"))
    placed = placed.join(centers, "center", "left").withColumn("main", F.coalesce("main", "center"))
    rows = written(_block_pairs(placed), "block-pairs")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [sketch_bits(x.values.to_numpy().view(np.uint64)).tobytes() for x in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.binary())], ["doc_id", "bits"])

    sketches = (sets.select("doc_id", "shingles").join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
                .mapInArrow(sketch, "doc_id long, bits binary"))

    def close(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        component = table.column("component").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(component), -1)
        wanted = np.zeros(len(component), dtype=bool)
        guests, hosts = _sides(table)
        for i in guests:
            others = hosts[component[hosts] != component[i]]
            others = others[np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64) <= most]
            wanted[others] = True
            wanted[i] |= len(others) > 0
        return table.drop_columns(["bits"]).filter(pa.array(wanted))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component = (table.column(c).to_numpy() for c in ("doc_id", "component"))
        bucket = table.column("bucket")[0].as_py()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint32)
        signatures = signatures.reshape(len(ids), -1)
        bands = _bands(signatures)
        shingles = [x.values.to_numpy() for x in table.column("shingles")]
        found = []
        guests, hosts = _sides(table)
        for i in guests:
            others = hosts[component[hosts] != component[i]]
            others = others[(signatures[others] == signatures[i]).sum(axis=1) >= least]
            others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == bucket]
            if len(others):
                linked = others[_similar(shingles[i], [shingles[j] for j in others], percent)]
                for j in linked[np.unique(component[linked], return_index=True)[1]]:
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    pair = ["bucket", "hosts", "guests"]
    near = rows.join(sketches, "doc_id").select(*rows.columns, "bits").groupBy(*pair).applyInArrow(close, rows.schema)
    return near.join(sets, "doc_id").groupBy(*pair).applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A-Z is
    lower-cased, words are runs of characters other than ASCII white space,
    and a document's set holds its distinct shingles of ``words`` words, or its
    whole word sequence if that is shorter.  Two documents are linked if their
    sets share at least ``percent`` per cent of their union.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    smallest ``doc_id`` that links lead to and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a ``doc_id`` are each returned; a null ``doc_id`` gets a
    null ``component_id`` and is kept.

    Two sets at the threshold of 80 per cent agree in no band with a
    probability of 5 in 100,000; it falls steeply above the threshold.
    """
    sketches = written(_sketches(docs, words), "sketches")
    named = sketches.where("doc_id is not null and set_key is not null")
    classes = written(named.groupBy("set_key").agg(F.min("doc_id").alias("center")), "classes")
    ids = classes.select(F.col("center").alias("doc_id"))
    buckets = named.select("doc_id", "bands").join(ids, "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last"))
    members = written(buckets.join(shared.where("center != last").drop("last"), "bucket").distinct(), "members")

    member_ids = members.select("doc_id").distinct()
    sets = written(_full_sets(docs, member_ids, words), "shingle-sets")
    pairs = members.where("doc_id != center").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(_confirmed(_agreeing(pairs, sets, percent), sets, percent), "confirmed")
    components = connected_components(links)
    more = _across_components(members, sets, components, percent)
    components = connected_components(
        components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    of_class = classes.join(components.withColumnRenamed("node", "center"), "center", "left").select(
        "set_key", F.coalesce("component", "center").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles at 80 per cent."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"), words=2, percent=80)
