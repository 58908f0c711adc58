"""Languages, benchmark passages, packing, token files, page texts and language models."""

import itertools
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrank.llm import katz, token_files
from tallyrank.llm.decontamination import find_benchmark_passages
from tallyrank.llm.languages import identify_languages, learn_profiles
from tallyrank.llm.main_text import extract_main_text, labelled_tree, main_text
from tallyrank.llm.packing import best_boundaries, pack_documents
from tallyrank.llm.token_files import EliasFano, WordEncoder, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, items string"


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs.where("doc_id % 3 = 0"), learn_profiles(docs.where("doc_id % 3 > 0")))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    profiles = learn_profiles(spark.createDataFrame([(1, "the cat", "en", ""), (2, None, "en", ""), (3, "x", None, "")], SCHEMA))
    rows = spark.createDataFrame([(1, None, "", ""), (2, "12 !?", "", ""), (3, "The CAT", "", "")], SCHEMA)
    assert [r.lang_pred for r in identify_languages(rows, profiles).orderBy("doc_id").collect()] == ["und", "und", "en"]
    assert identify_languages(rows, {}).where("lang_pred = 'und' and score = 0").count() == 3


def test_benchmark_passages(spark, monkeypatch):
    words = [f"q{i}" for i in range(14)]
    items = [(1, " ".join(words)), (2, "Short, item"), (3, None), (4, "?!"), (5, " ".join(words[4:]))]
    text = "Well: Q0-" + " ".join(words[1:10]) + "! then short ITEM." + " q3" * 5
    docs = spark.createDataFrame([(1, text, "", "x"), (2, None, "", ""), (3, " ".join(words[:9]), "", "")], SCHEMA)
    questions = spark.createDataFrame(items, "item_id long, text string")
    for limit in (8_000_000, 40):  # one automaton, then several
        monkeypatch.setattr("tallyrank.llm.decontamination.AUTOMATON_CHARS", limit)
        one, two, three = find_benchmark_passages(docs, questions).orderBy("doc_id").collect()
        assert (one.n_words, one.n_hit, one["items"]) == (19, 12, ["1", "2"])
        assert [text[p.start:p.end] for p in one.passages] == ["Q0-" + " ".join(words[1:10]), "short ITEM"]
        assert (two.n_words, two.n_hit, three.n_words, three.n_hit) == (0, 0, 9, 0)


def test_boundaries_pad_least():
    histogram = [(3, 5), (4, 1), (9, 7), (10, 2), (30, 1), (31, 4), (70, 1)]
    pad = lambda bounds: sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram)
    lengths = [length for length, _ in histogram]
    for buckets in range(1, 9):
        best = min(pad([*c, 70]) for c in itertools.combinations(lengths[:-1], min(buckets, 7) - 1))
        found = best_boundaries(histogram, buckets)
        assert len(found) <= buckets and pad(found) == best
    assert best_boundaries([], 4) == []


def test_batches_stay_in_the_budget(spark):
    rows = [(i, "w " * (i * i % 97), "", "") for i in range(200)] + [(500, None, "", ""), (501, "w " * 900, "", "")]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), buckets=4, budget=400).collect()
    assert {r.doc_id: r.n_tokens for r in packed} == {i: len((text or "").split()) + 1 for i, text, *_ in rows}
    batches = {}
    for r in packed:
        assert r.padding == r.bucket_length - r.n_tokens >= 0
        batches.setdefault((r.bucket_length, r.batch), []).append(r.slot)
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and (length * len(slots) <= 400 or len(slots) == 1)
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_elias_fano_selects_every_boundary():
    values = np.cumsum(np.random.default_rng(3).integers(0, 5000, 3000))
    for own in (values, np.arange(1, 700), np.array([7]), np.array([0, 0, 0, 1 << 35])):
        ends = EliasFano.of(own)
        assert ends.all().tolist() == own.tolist() == [ends.select(i) for i in range(len(own))]


def test_token_files_give_back_the_library_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["Two  spaces, a\ttab \n and don't", None, "", " ", " lead", "trail  ", "é　 wide  x", "<|endoftext|> a",
             "hello  <|endoftext|> world", "word " * 3000, "w" * 500 + " é à — “x” ¿y ", "a \x1c b\x85 c"]
    with open(path) as file:
        write_token_files(spark.createDataFrame([(9 - i, t, "", "") for i, t in enumerate(texts)], SCHEMA),
                          f"{tmp_path}/ids", file.read())
    found = read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    before = 0
    for row, text in zip(found, reversed(texts), strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids + [0] and row.start == before
        assert row.n_tokens == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        before += len(row.ids)


def test_remembered_words_give_the_library_ids(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    library, encoder = Tokenizer.from_str(tokenizer), WordEncoder(tokenizer)
    monkeypatch.setattr(token_files, "REMEMBERED", 400)
    dice = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000", "\u2009", "a", "Word", "don't", "'s", "'ll",
             "'", "42", "7", ".", ", ", "...", "é", "À", "“", "—", "¿", "漢字", "🙂", "_", "<|", "|>", "\0", "\x7f", "ß1", "ſ"]
    for _ in range(60):
        texts = ["".join(dice.choices(parts, k=dice.choice([0, 1, 3, 30]))) for _ in range(40)]
        if not dice.randrange(6):
            texts[3] += " <|endoftext|> x"
        ids, sizes = encoder.encode([t.encode() for t in texts])
        found = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>no</title></head><body><header>Site</header><ul class=menu><li><a href=/>Home</a></ul>"
            "<article><h1>Head&amp;line</h1><p>It is <b>b</b>old.<br>Next\n  line<p>Bye.<div class='comments'><p>I like this "
            "page very much and would like to read more of it</div></article><script>var a='<p>';</script><footer>&copy;</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "", " "), (4, "", "<p")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert found[0].text == "Head&line It is bold. Next line Bye." and found[0].n_chars == len(found[0].text)
    assert [r.text for r in found[1:3]] == ["", ""] and len(found) == 4


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'>{}</body>",
    "<div class='content-sidebar-wrap'>{}<div class=sidebar><p>Other news of the day</div></div>",
    "<form id=page><div class='header-below'><main>{}</main></div></form>",
    "{}<div class=comments><article><header>Ann</header><p>" + "I like this page very much. " * 20 + "</article></div>",
])
def test_names_on_wrappers_do_not_hide_the_article(page):
    article = ("<article><header class='entry-header'><h1>The headline</h1></header><p>The river rose by a metre over night, "
               "and the ferry stays in the harbour until Monday.</p></article>")
    assert main_text(page.format(article), labelled_tree()) == (
        "The headline The river rose by a metre over night, and the ferry stays in the harbour until Monday.")


def test_links_without_telling_names_are_told_by_density():
    story = "The river rose by a metre over night, and the ferry stays in the harbour until Monday."
    links = "".join(f"<li><a href='/{x}'>{x} and other news of the day</a></li>" for x in ("Sport", "Weather", "Traffic"))
    page = f"<article><h1>High water</h1><p>{story}</p><ul>{links}</ul><p>{story}</p><ul><li>One boat is lost.</li></ul></article>"
    assert main_text(page, labelled_tree()) == f"High water {story} {story} One boat is lost."


@pytest.mark.parametrize("broken", ['<p a="', '<p a=">', "<a b='x ", "<!", "</", "<p", "<script ", "<b a='\">", "<"])
def test_broken_markup_is_read_in_linear_time(broken):
    page = f"<article><p>The first words.</p>{broken * (1_000_000 // len(broken))}<p>And the last.</p></article>"
    start = time.process_time()
    assert main_text(page, labelled_tree()).startswith("The first words.")
    assert time.process_time() - start < 10


def test_unmatched_ends_take_linear_time():
    start = time.process_time()
    assert main_text("<div>" * 50_000 + "</ul>" * 50_000, labelled_tree()) == ""
    assert time.process_time() - start < 10


class PlainKatz:
    """The same model with dictionaries."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order)]
        for text in texts:
            for k, gram in self.grams(text, order):
                self.counts[k][gram] += 1
        self.factors = [katz.discounts(Counter(c.values())) for c in self.counts]
        self.of = [Counter() for _ in range(order)]
        for of, counts in zip(self.of, self.counts):
            for (context, _), n in counts.items():
                of[context] += n
        self.words = {w for _, w in self.counts[0]}
        self.new = 1 - sum(self.seen(0, (), w) for w in self.words)

    @staticmethod
    def grams(text, order):
        words = [None] * (order - 1) + (text or "").lower().split() + [None]
        return [(k, (tuple(words[i - k:i]), words[i])) for i in range(order - 1, len(words)) for k in range(order)]

    def seen(self, k, context, word):
        n, of = self.counts[k][context, word], self.of[k][context]
        return n / (of + 1) if n > katz.RELIABLE else self.factors[k].get(n, 0) * n / max(of, 1)

    def p(self, context, word):
        k = len(context)
        if self.counts[k][context, word]:
            return self.seen(k, context, word)
        if not k:
            return self.new
        if not self.of[k][context]:
            return self.p(context[1:], word)
        after = [w for c, w in self.counts[k] if c == context]
        left = 1 - sum(self.seen(k, context, w) for w in after)
        return left / (1 - sum(self.p(context[1:], w) for w in after)) * self.p(context[1:], word)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_katz_equals_a_plain_model_whose_probabilities_add_up_to_one(spark, monkeypatch, order):
    learned = ["the red fox sees the hen", "the hen sees the red hen", "a fox", None, "the the the the the the the the the",
               "A hen runs", *["so it goes"] * 7]
    held_out = ["the hen runs", "a red dog sees a fox", "", "dog dog", "so it goes on", "the the the hen"]
    plain = PlainKatz(learned, order)
    for context in {c for c, _ in plain.counts[-1]}:
        assert math.isclose(sum(plain.p(context, w) for w in [*plain.words, "unheard"]), 1)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(learned + held_out)], SCHEMA)
    for size in (katz.BLOCK_BYTES, 30):  # one block in each partition, then many, counted in many groups
        monkeypatch.setattr(katz, "BLOCK_BYTES", size)
        monkeypatch.setattr(katz, "COUNTED_BYTES", size)
        found = katz.score_documents(docs, F.col("doc_id") >= len(learned), order).orderBy("doc_id").collect()
        for row, text in zip(found, learned + held_out, strict=True):
            wanted = sum(math.log10(plain.p(*g)) for k, g in plain.grams(text, order) if k == order - 1)
            assert math.isclose(row.score, wanted, rel_tol=1e-9) and row.n_tokens == len((text or "").split()) + 1


def test_katz_beats_single_words_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scores = katz.score_documents(docs, F.col("doc_id") % 5 == 0)
    assert scores.count() == docs.count()
    score, base = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert base < score < 0
    assert katz.score_documents(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    alone = katz.score_documents(spark.createDataFrame([(1, "a b", "", "")], SCHEMA), F.lit(True)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0)
