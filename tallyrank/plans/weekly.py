"""Weekly growth: new machines per tenant in 7-day windows, and their rankings.

Machines are enriched with their tenant's name, counted per tenant in
tumbling 7-day windows (epoch-aligned, so weeks start Thursday 00:00 UTC),
and each window is ranked.  The published ranking keeps one tenant per
distinct count (the smallest tenant id) and then the ten smallest counts,
which is what the original weekly board holds; the ten largest tenants per
window are offered as the ranking most users want.  Rankings become board
writes under ``machineIncrease:<window start ms>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.render import machine_line, set_key, tenant_week_line, tenant_week_member
from tallyrank.functions.time import millis_to_time
from tallyrank.operators.ordering import with_global_position
from tallyrank.operators.ranking import distinct_score_rank, one_per_score, top_n
from tallyrank.operators.windows import windowed_aggregate, with_window_bounds
from tallyrank.session import run_folder
from tallyrank.sinks.boards import BoardStore
from tallyrank.sinks.tables import write_table
from tallyrank.sinks.text import write_lines
from tallyrank.sources import machines as M
from tallyrank.sources.tables import read_table

WEEK = "7 days"
WEEK_MS = 7 * 86_400_000
TOP_N = 10
BOARD_PREFIX = "machineIncrease"
PAGE_SIZE = 100


def enriched_machines(spark: SparkSession, data_dir: str, cursor: int = 0) -> DataFrame:
    return M.enrich(read_table(spark, data_dir, "machine"), read_table(spark, data_dir, "tenant"), cursor)


def tenant_week_counts(enriched: DataFrame) -> DataFrame:
    """``window_start_ms, window_end_ms, tenant_id, tenant_name, machine_count``.

    The name is that of the group's row with the largest id, NULL included.
    """
    counts = windowed_aggregate(
        enriched, millis_to_time("created_at_ms"), ["tenant_id"],
        [F.count(F.lit(1)).alias("machine_count"),
         F.max_by("tenant_name", "id").alias("tenant_name")], WEEK)
    return with_window_bounds(counts).select(
        "window_start_ms", "window_end_ms", "tenant_id", "tenant_name", "machine_count")


def bottom_distinct(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """One tenant per distinct count (smallest id), the ``n`` smallest counts per window."""
    ranked = distinct_score_rank(counts, ["window_start_ms", "window_end_ms"], "machine_count",
                                 "tenant_id", ["tenant_name"], n, descending=False)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "tenant_id", "tenant_name",
                         "machine_count")


def week_board_writes(ranked: DataFrame, swap_bounds: bool = True) -> DataFrame:
    """Ranking rows -> scored writes ``machineIncrease:<window start>``."""
    return ranked.select(
        "window_start_ms", "rank",
        set_key(BOARD_PREFIX, "window_start_ms").alias("set_key"),
        F.col("machine_count").cast("double").alias("score"),
        tenant_week_member("window_start_ms", "window_end_ms", "machine_count", "tenant_name",
                           swap_bounds).alias("member"),
    )


# -- named jobs ---------------------------------------------------------------

def machine_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines with id > 0 and a creation time, with tenant name and typed columns."""
    return enriched_machines(spark, data_dir)


def machine_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Machines the ingest rejects for a missing creation time, written to a
    quarantine table."""
    rejected = M.rejects(read_table(spark, data_dir, "machine"))
    return write_table(rejected, output or f"{run_folder(spark, 'machine-rejects')}/quarantine")


def keyset_page(spark: SparkSession, data_dir: str, cursor: int = 0,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """One poll: the enriched rows of the next ``page_size`` ids after ``cursor``."""
    machines = read_table(spark, data_dir, "machine")
    page = M.next_page_ids(machines, cursor, page_size)
    in_page = machines.join(page, "id", "left_semi")
    return M.enrich(in_page, read_table(spark, data_dir, "tenant"), cursor)


def keyset_paging_scan(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The page each machine is returned in when the table is read by keyset
    pages from cursor 0.

    Page k holds the ids at positions [k * size, (k + 1) * size) of the
    ascending order of ids > 0, so the page number is computed from the
    global position instead of running one query per page.
    """
    ids = M.past_cursor(read_table(spark, data_dir, "machine"), 0).select("id")
    positioned = with_global_position(ids, ["id"], "_pos")
    return positioned.select("id", F.floor(F.col("_pos") / F.lit(page_size)).cast("long").alias("page_no"))


def weekly_tenant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New machines per tenant and 7-day window, with the latest row's tenant name."""
    return tenant_week_counts(enriched_machines(spark, data_dir))


def weekly_tenant_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's new machines per 7-day window next to its count in the
    previous window (0 when it had none) and the difference.

    The previous week is found by an equi-join on (tenant, window start - 7
    days) of the weekly counts with themselves: both sides hold one row per
    (week, tenant), so a tenant with many machines is still one row a week.
    """
    counts = weekly_tenant_counts(spark, data_dir)
    previous = counts.select(
        (F.col("window_start_ms") + F.lit(WEEK_MS)).alias("window_start_ms"), "tenant_id",
        F.col("machine_count").alias("previous_count"))
    joined = counts.join(previous, ["window_start_ms", "tenant_id"], "left")
    prior = F.coalesce(F.col("previous_count"), F.lit(0)).cast("long")
    return joined.select("window_start_ms", "tenant_id", "tenant_name", "machine_count",
                         prior.alias("previous_count"), (F.col("machine_count") - prior).alias("growth"))


def weekly_distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, one tenant per distinct machine count: the smallest tenant id."""
    counts = weekly_tenant_counts(spark, data_dir)
    out = one_per_score(counts, ["window_start_ms"], "machine_count", "tenant_id", ["tenant_name"])
    return out.select("window_start_ms", "machine_count", "tenant_id", "tenant_name")


def weekly_bottom_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the ten smallest distinct machine counts, one tenant each."""
    return bottom_distinct(weekly_tenant_counts(spark, data_dir))


def weekly_top_tenants(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Per window, the ten tenants with the most new machines (ties by tenant id)."""
    counts = weekly_tenant_counts(spark, data_dir)
    ranked = top_n(counts, ["window_start_ms"], "machine_count", "tenant_id", n)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "tenant_id", "tenant_name",
                         "machine_count")


def weekly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly bottom-ten row as a scored board write."""
    return week_board_writes(weekly_bottom_distinct(spark, data_dir))


def weekly_growth_publish(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Final weekly board state after upserting every weekly write into the board store."""
    store = BoardStore(spark, store_path or f"{run_folder(spark, 'weekly-boards')}/store")
    store.publish(weekly_payloads(spark, data_dir), ["window_start_ms", "rank"])
    return store.members()


def weekly_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ranking rows as ``ScoredTenantMachine{...}`` text lines."""
    ranked = weekly_bottom_distinct(spark, data_dir)
    rows = ranked.select("window_start_ms", "rank",
                         tenant_week_line("tenant_name", "machine_count", "window_start_ms",
                                          "window_end_ms").alias("line"))
    folder = run_folder(spark, "weekly-lines")
    rows = write_table(rows, f"{folder}/rows")
    write_lines(rows, f"{folder}/text")
    return rows


def machine_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched machines as ``Machine{...}`` debug text lines, keyed by id."""
    return enriched_machines(spark, data_dir).select("id", machine_line().alias("line"))


# -- reference SQL (DuckDB, tables registered as views) ------------------------

ENRICHED_MACHINES_SQL = """
SELECT m.id, coalesce(m.tenant_id, 0)::BIGINT AS tenant_id, t.name AS tenant_name, m.machine_name,
  coalesce(m.category_id, 0)::INTEGER AS category_id, coalesce(m.brand_id, 0)::INTEGER AS brand_id,
  coalesce(m.model_id, 0)::INTEGER AS model_id, m.factory_company,
  coalesce(m.machine_age, 0)::BIGINT AS machine_age, coalesce(m.origin_worth, 0.0)::DOUBLE AS origin_worth,
  epoch_us(m.created_at) // 1000 AS created_at_ms
FROM machine m LEFT JOIN tenant t ON m.tenant_id = t.id
WHERE m.id > 0 AND m.created_at IS NOT NULL
"""

MACHINE_REJECTS_SQL = """
SELECT id, 'null_created_at' AS reason FROM machine WHERE id > 0 AND created_at IS NULL
"""

KEYSET_FIRST_PAGE_SQL = f"""
SELECT e.* FROM ({ENRICHED_MACHINES_SQL}) e
WHERE e.id IN (SELECT id FROM machine WHERE id > 0 ORDER BY id LIMIT 100)
"""

KEYSET_PAGES_SQL = """
SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 AS page_no FROM machine WHERE id > 0
"""

TENANT_WEEK_COUNTS_SQL = f"""
SELECT ws AS window_start_ms, ws + 604800000 AS window_end_ms, tenant_id,
  arg_max_null(tenant_name, id) AS tenant_name, count(*) AS machine_count
FROM (SELECT *, (created_at_ms // 604800000) * 604800000 AS ws FROM ({ENRICHED_MACHINES_SQL}))
GROUP BY ws, tenant_id
"""

DISTINCT_SCORES_SQL = f"""
SELECT window_start_ms, machine_count, tenant_id, tenant_name FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms, machine_count ORDER BY tenant_id) AS rn
  FROM ({TENANT_WEEK_COUNTS_SQL})
) WHERE rn = 1
"""

BOTTOM_DISTINCT_SQL = f"""
SELECT window_start_ms, window_start_ms + 604800000 AS window_end_ms, rank, tenant_id, tenant_name,
  machine_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY machine_count) - 1 AS rank
  FROM ({DISTINCT_SCORES_SQL})
) WHERE rank < 10
"""

TOP_TENANTS_SQL = f"""
SELECT window_start_ms, window_end_ms, rank, tenant_id, tenant_name, machine_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY machine_count DESC, tenant_id) - 1
    AS rank
  FROM ({TENANT_WEEK_COUNTS_SQL})
) WHERE rank < 10
"""

WEEK_RECORD_LINES_SQL = f"""
SELECT window_start_ms, rank,
  'ScoredTenantMachine{{tenantName=' || coalesce(tenant_name, 'null') || ', machineCount=' || machine_count
  || ', startTime=' || window_end_ms || ', endTime=' || window_start_ms || '}}' AS line
FROM ({BOTTOM_DISTINCT_SQL})
"""

WEEK_PAYLOADS_SQL = f"""
SELECT window_start_ms, rank, 'machineIncrease:' || window_start_ms AS set_key,
  machine_count::DOUBLE AS score,
  '{{"endTime":' || window_start_ms || ',"key":' || window_start_ms || ',"machineCount":' || machine_count
  || ',"scored":' || machine_count || '.0,"startTime":' || window_end_ms
  || coalesce(',"tenantName":' || to_json(tenant_name), '') || '}}' AS member
FROM ({BOTTOM_DISTINCT_SQL})
"""

WEEK_BOARD_SQL = f"""
SELECT set_key, score, arg_max(member, window_start_ms * 100 + rank) AS member
FROM ({WEEK_PAYLOADS_SQL}) GROUP BY set_key, score
"""

TENANT_WEEK_GROWTH_SQL = f"""
WITH c AS ({TENANT_WEEK_COUNTS_SQL})
SELECT c.window_start_ms, c.tenant_id, c.tenant_name, c.machine_count,
  coalesce(p.machine_count, 0) AS previous_count, c.machine_count - coalesce(p.machine_count, 0) AS growth
FROM c LEFT JOIN c p ON p.tenant_id = c.tenant_id AND p.window_start_ms = c.window_start_ms - 604800000
"""
