"""Action-log jobs over a folder of tables: times, latest states, retries and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emulsion.operators import ledger
from emulsion.plans.sql_parts import classified_cte
from emulsion.sources.tables import Tables

_STRICT_SQL = r"regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')"
# DuckDB reading of the day-first log time: the exact shape, no 60th second, a real date
LOG_TIME_SQL = (f"CASE WHEN {_STRICT_SQL} AND CAST(substr(date, 18, 2) AS INTEGER) < 60 "
                "THEN try_strptime(date, '%d/%m/%Y %H:%M:%S') END")
_T_SQL = LOG_TIME_SQL


def log_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every action-log row with its day-first date text read as a timestamp."""
    return ledger.log_timestamp(Tables(spark, root).action_log)


LOG_TIMESTAMP_SQL = f"SELECT source, action, status, url, {_T_SQL} AS logged_at FROM action_log"


def latest_log_status(spark: SparkSession, root: str) -> DataFrame:
    """The current state of each logged page or asset: latest status and attempt count."""
    return ledger.latest_log_status(Tables(spark, root).action_log)


LATEST_LOG_STATUS_SQL = f"""WITH r AS (SELECT action, url, status, {_T_SQL} AS t FROM action_log WHERE url IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY action, url
        ORDER BY t DESC NULLS LAST, (status = 'SUCCESS') DESC, status DESC) AS rn FROM r)
SELECT action, url, max(status) FILTER (WHERE rn = 1) AS status, count(*)::BIGINT AS attempts, max(t) AS last_at
FROM k GROUP BY action, url"""


def retry_failed(spark: SparkSession, root: str) -> DataFrame:
    """Pages and assets whose every logged attempt failed, to be queued again."""
    return ledger.retry_failed(Tables(spark, root).action_log)


RETRY_FAILED_SQL = f"""SELECT action, url, count(*)::BIGINT AS failures, max({_T_SQL}) AS last_at
FROM action_log WHERE url IS NOT NULL GROUP BY action, url
HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0"""


def logged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages the action log already records as processed, whatever the outcome."""
    t = Tables(spark, root)
    return ledger.logged_urls(t.page_snapshots, t.action_log)


LOGGED_URLS_SQL = """SELECT DISTINCT url, action FROM action_log
WHERE action IN ('page process', 'image process') AND url IN (SELECT url FROM page_snapshots)"""


def harvest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per crawler: records held, item pages processed or failed, listing pages done."""
    t = Tables(spark, root)
    return ledger.harvest_progress(t.images, t.action_log)


HARVEST_PROGRESS_SQL = """WITH u AS (
  SELECT source, action, url, max(CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END) AS ok
  FROM action_log WHERE action IN ('page process', 'image process') AND url IS NOT NULL GROUP BY ALL),
l AS (
  SELECT source,
         count(*) FILTER (WHERE action = 'image process' AND ok = 1) AS items_ok,
         count(*) FILTER (WHERE action = 'image process' AND ok = 0) AS items_failed,
         count(*) FILTER (WHERE action = 'page process') AS pages_done
  FROM u GROUP BY source),
h AS (SELECT source, count(*) AS records, count(DISTINCT id) AS distinct_ids FROM images GROUP BY source)
SELECT coalesce(h.source, l.source) AS source, coalesce(h.records, 0)::BIGINT AS records,
       coalesce(h.distinct_ids, 0)::BIGINT AS distinct_ids, coalesce(l.items_ok, 0)::BIGINT AS items_ok,
       coalesce(l.items_failed, 0)::BIGINT AS items_failed, coalesce(l.pages_done, 0)::BIGINT AS pages_done
FROM h FULL JOIN l ON h.source = l.source"""


def harvest_growth(spark: SparkSession, root: str) -> DataFrame:
    """Records each harvest run added, per source and class: which runs still bring new images."""
    t = Tables(spark, root)
    return ledger.harvest_growth(t.images, t.action_log, t.medium_rules)


HARVEST_GROWTH_SQL = f"""WITH {classified_cte('images', 'medium')},
a AS (SELECT source, nullif(regexp_extract(url, '/([0-9]+)', 1), '') AS id, CAST({_T_SQL} AS DATE) AS day
      FROM action_log WHERE action = 'image process' AND status = 'SUCCESS'),
f AS (SELECT source, id, min(day) AS run_date FROM a WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY source, id)
SELECT f.run_date, i.source, k.class, count(DISTINCT i.id)::BIGINT AS records
FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
JOIN f ON i.source = f.source AND i.id = f.id GROUP BY ALL"""
