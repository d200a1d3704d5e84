"""Download planning jobs over a folder of tables: pending assets, owners, quota and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.functions.urls import asset_path as path_of
from emulsion.functions.urls import safe_key
from emulsion.operators import downloads, quotas
from emulsion.operators.downloads import DEFAULT_QUOTA
from emulsion.operators.mapping import allowed_images
from emulsion.plans import catalogue
from emulsion.plans.sql_parts import classified_cte
from emulsion.plans.runs import Run, acquire_run, acquired_files, extended_log
from emulsion.session import scratch_path
from emulsion.sources.fetch import stored_assets
from emulsion.sources.tables import Tables


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Image records whose asset URL has never been attempted."""
    t = Tables(spark, root)
    return downloads.pending_downloads(t.images, t.action_log)


PENDING_DOWNLOADS_SQL = """SELECT DISTINCT source, id, url FROM images i
WHERE url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM action_log l WHERE l.action = 'download' AND l.url = i.url)"""


def pending_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Pending downloads of the configured classes, each record classed by its own medium."""
    t = Tables(spark, root)
    return downloads.pending_by_class(t.images, t.action_log, t.medium_rules, t.classes)


_ALLOWED_PENDING = f"""{classified_cte('images', 'medium')},
pbc AS (
  SELECT DISTINCT k.class, c.config_pos, i.source, i.id, i.url
  FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
  JOIN classes c ON c.class = k.class
  WHERE i.url IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM action_log l WHERE l.action = 'download' AND l.url = i.url))"""

PENDING_BY_CLASS_SQL = f"WITH {_ALLOWED_PENDING} SELECT class, source, id, url FROM pbc"


def distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """One owner per pending asset URL, so no file is fetched twice."""
    t = Tables(spark, root)
    return (downloads.distinct_assets(t.images, t.action_log, t.medium_rules, t.classes)
            .select("url", "class", "source", "id", "sharers"))


_OWNERS = f"""{_ALLOWED_PENDING},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY config_pos, source, id) AS rn FROM pbc),
sharers AS (SELECT url, count(*)::BIGINT AS sharers FROM (SELECT DISTINCT url, source, id FROM pbc) GROUP BY url),
owners AS (
  SELECT r.url, r.class, r.source, r.id, s.sharers FROM ranked r JOIN sharers s USING (url) WHERE rn = 1)"""

DISTINCT_ASSETS_SQL = f"WITH {_OWNERS} SELECT url, class, source, id, sharers FROM owners"


def download_quota(spark: SparkSession, root: str, n: int = DEFAULT_QUOTA) -> DataFrame:
    """At most n new downloads per class in one run, ranked by (source, id, url)."""
    t = Tables(spark, root)
    owners = downloads.distinct_assets(t.images, t.action_log, t.medium_rules, t.classes)
    return downloads.download_quota(owners, n).select("class", "rank", "source", "id", "url")


_QUOTA = f"""{_OWNERS},
quota AS (
  SELECT class, (row_number() OVER (PARTITION BY class ORDER BY source, id, url))::INTEGER AS rank,
         source, id, url FROM owners)"""

DOWNLOAD_QUOTA_SQL = f"WITH {_QUOTA} SELECT class, rank, source, id, url FROM quota WHERE rank <= {DEFAULT_QUOTA}"


def _ext_sql(url: str) -> str:
    seg = f"regexp_extract(regexp_replace({url}, '[?#].*$', ''), '[^/]*$')"
    after = f"CASE WHEN contains({seg}, '.') THEN regexp_extract({seg}, '[^.]*$') END"
    ext = f"regexp_extract({after}, '[A-Za-z0-9]+$')"
    return f"CASE WHEN {after} IS NULL OR {ext} = '' THEN 'bin' ELSE {ext} END"


def asset_path(spark: SparkSession, root: str) -> DataFrame:
    """The relative file path each allowed image's asset is saved under."""
    t = Tables(spark, root)
    return downloads.asset_paths(allowed_images(t.images, t.medium_rules, t.classes))


ASSET_PATH_SQL = f"""WITH {classified_cte('images', 'medium')},
a AS (
  SELECT DISTINCT i.source, i.id, i.url, k.class
  FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
  JOIN classes c ON c.class = k.class WHERE i.url IS NOT NULL)
SELECT source, id, url, class, class || '/' || source || '_' || id || '.' || ({_ext_sql('url')}) AS path,
       NOT (contains(source, '/') OR contains(source, '\\') OR contains(id, '/') OR contains(id, '\\')) AS valid
FROM a"""


def fill_quotas(spark: SparkSession, root: str, n: int = DEFAULT_QUOTA) -> DataFrame:
    """At most n new downloads per class, with assets that several classes could use shared out so
    that most places are filled."""
    t = Tables(spark, root)
    return quotas.fill_quotas(downloads.pending_by_class(t.images, t.action_log, t.medium_rules, t.classes), n)


def next_download(spark: SparkSession, root: str) -> DataFrame:
    """The single next pending image the one-at-a-time downloader would take."""
    t = Tables(spark, root)
    return downloads.next_download(downloads.pending_downloads(t.images, t.action_log))


NEXT_DOWNLOAD_SQL = f"SELECT source, id, url FROM ({PENDING_DOWNLOADS_SQL}) ORDER BY source, id, url LIMIT 1"


def download_summary(spark: SparkSession, root: str, n: int = DEFAULT_QUOTA) -> DataFrame:
    """Download attempts, successes, failures and distinct assets per class."""
    t = Tables(spark, root)
    return downloads.download_summary(t.images, t.action_log, t.medium_rules, t.classes, n)


DOWNLOAD_SUMMARY_SQL = f"""WITH {classified_cte('images', 'medium')},
a AS (
  SELECT k.class, c.config_pos, i.source, i.id, i.url
  FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
  JOIN classes c ON c.class = k.class WHERE i.url IS NOT NULL),
o AS (SELECT url, class FROM (
  SELECT url, class, row_number() OVER (PARTITION BY url ORDER BY config_pos, source, id) AS rn FROM a) WHERE rn = 1),
d AS (SELECT l.url, l.status, o.class FROM action_log l JOIN o ON l.url = o.url WHERE l.action = 'download'),
s AS (SELECT class, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
             count(*) FILTER (WHERE status = 'FAILURE') AS failures, count(DISTINCT url) AS distinct_urls
      FROM d GROUP BY class)
SELECT c.class, coalesce(s.attempts, 0)::BIGINT AS attempts, coalesce(s.successes, 0)::BIGINT AS successes,
       coalesce(s.failures, 0)::BIGINT AS failures, coalesce(s.distinct_urls, 0)::BIGINT AS distinct_urls,
       coalesce(s.distinct_urls, 0) >= {DEFAULT_QUOTA} AS reached
FROM classes c LEFT JOIN s ON c.class = s.class"""


def plan_downloads(spark: SparkSession, root: str, n: int = DEFAULT_QUOTA, out_root: str | None = None) -> DataFrame:
    """The download manifest for one run: owners within the quota, with file paths.  It is written under
    ``out_root`` for the fetching step, beside the owners ``rejected`` for a path separator."""
    t = Tables(spark, root)
    run = Run(spark, out_root or scratch_path(spark, "planned-downloads"))
    manifest, rejected = downloads.plan_downloads(t.images, run.extended(t.action_log, "action_log"), t.medium_rules, t.classes, n)
    run.write(rejected, "runs/rejected")
    return run.write(manifest, "runs/manifest")


PLAN_DOWNLOADS_SQL = f"""WITH {_QUOTA}
SELECT class, rank, source, id, url, class || '/' || source || '_' || id || '.' || ({_ext_sql('url')}) AS path
FROM quota WHERE rank <= {DEFAULT_QUOTA}
  AND NOT (contains(source, '/') OR contains(source, '\\') OR contains(id, '/') OR contains(id, '\\'))"""


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose every download failed, as a pending list that may be fetched again."""
    t = Tables(spark, root)
    return (downloads.pending_downloads(t.images, t.action_log, retry_failed=True)
            .join(downloads.retryable_urls(t.action_log), "url", "left_semi")
            .select("source", "id", "url", F.lit(True).alias("retry")))


RETRY_QUEUE_SQL = """WITH f AS (
  SELECT url FROM action_log WHERE action = 'download' AND url IS NOT NULL
  GROUP BY url HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0)
SELECT DISTINCT i.source, i.id, i.url, true AS retry FROM images i JOIN f ON i.url = f.url"""


def audit_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads logged as successful although no usable file was ever served."""
    t = Tables(spark, root)
    return downloads.audit_downloads(t.action_log, t.asset_fetches)


# the letters of "<!doctype html" or "<html" in hex, in either case, after white space
_HTML_SQL = ("regexp_matches(hex(body), "
             "'^(0[9A-D]|20)*3C(21[46]4[46]F[46]3[57]4[57]9[57]0[46]520)?[46]8[57]4[46]D[46]C')")
_FAULT_SQL = f"""CASE WHEN error IS NOT NULL THEN 'error'
  WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'status'
  WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty' WHEN {_HTML_SQL} THEN 'html' END"""

AUDIT_DOWNLOADS_SQL = f"""WITH f AS (
  SELECT url, fetched_at, http_status, error, {_FAULT_SQL} AS reason,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM asset_fetches)
SELECT url, fetched_at, http_status, error, reason FROM f
WHERE rn = 1 AND url NOT IN (SELECT url FROM f WHERE reason IS NULL)
  AND url IN (SELECT url FROM action_log WHERE action = 'download' AND status = 'SUCCESS')"""


def plan_reviewed_downloads(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The manifest of all pending assets, classed by the reviewed mediums table, so that
    reviewers' decisions reach the downloads.  The mediums table and the manifest are written
    under ``out_root``; a run with quota n takes ranks 1 to n of each class."""
    t = Tables(spark, root)
    out = out_root or scratch_path(spark, "reviewed-downloads")
    mediums = catalogue.apply_reviewed_mappings(spark, root, f"{out}/mediums.parquet")
    images = t.images.where(safe_key("source") & safe_key("id"))
    owners = downloads.distinct_assets(images, t.action_log, t.medium_rules, t.classes, mediums=mediums,
                                       keys=tuple(catalogue.MEDIUM_KEYS))
    manifest = downloads.rank_owners(owners).select("class", "rank", "source", "id", "url",
                                                    path_of("class", "source", "id", "url").alias("path"))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest.parquet")
    return spark.read.schema(manifest.schema).parquet(f"{out}/manifest.parquet")


_SAFE_SQL = "NOT (contains(source, '/') OR contains(source, '\\') OR contains(id, '/') OR contains(id, '\\'))"
_PATH_SQL = f"class || '/' || source || '_' || id || '.' || ({_ext_sql('url')})"

PLAN_REVIEWED_DOWNLOADS_SQL = f"""WITH a AS ({catalogue.APPLY_REVIEWED_MAPPINGS_SQL}),
c AS (
  SELECT i.source, i.id, i.url, c.class, c.config_pos
  FROM images i JOIN a ON i.source = a.source AND i.id = a.id AND i.medium = a.medium JOIN classes c ON c.class = a.new_medium
  WHERE i.url IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM action_log l WHERE l.action = 'download' AND l.url = i.url)),
o AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY config_pos, source, id) AS rn FROM c WHERE {_SAFE_SQL})
SELECT class, (row_number() OVER (PARTITION BY class ORDER BY source, id, url))::INTEGER AS rank, source, id, url,
       {_PATH_SQL} AS path
FROM o WHERE rn = 1"""


def resume_downloads(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Carry on a download run: save every pending asset that the stored fetches answer, in
    whatever format it was served, and log each one.  Run again on the same ``out_root``, it
    finds nothing to do."""
    t = Tables(spark, root)
    out = out_root or scratch_path(spark, "downloads")
    images = t.images.where(safe_key("source") & safe_key("id"))
    owners = downloads.distinct_assets(images, extended_log(t, out), t.medium_rules, t.classes)
    plan = (owners.join(t.asset_fetches.select("url"), "url", "left_semi")
            .select("class", "source", "id", "url", path_of("class", "source", "id", "url").alias("path")))
    log = acquire_run(t, out, plan=plan, mirror=stored_assets(t.asset_fetches))
    return acquired_files(spark, out, log)


RESUME_DOWNLOADS_SQL = f"""WITH {_ALLOWED_PENDING},
o AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY config_pos, source, id) AS rn FROM pbc WHERE {_SAFE_SQL}),
f AS (SELECT url, fetched_at, body, {_FAULT_SQL} IS NULL AS good FROM asset_fetches),
b AS (SELECT url, bool_or(good) AS ok, arg_max(body, fetched_at) FILTER (WHERE good) AS body FROM f GROUP BY url)
SELECT o.url, class, source, id, CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
       CASE WHEN ok THEN {_PATH_SQL.replace('url', 'o.url')} END AS path,
       CASE WHEN ok THEN octet_length(body)::BIGINT END AS length, CASE WHEN ok THEN sha256(body) END AS sha256
FROM o JOIN b ON o.url = b.url WHERE rn = 1"""
