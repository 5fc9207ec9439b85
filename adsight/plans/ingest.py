"""Raw inputs to tables: the log text, the app dictionary and the stop-word file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.plans.sqltext import parsed_lines
from adsight.session import scratch_path
from adsight.sources import sinks
from adsight.sources.log_text import ingest_lines, ingest_rejects
from adsight.sources.lookups import app_dictionary as build_dictionary
from adsight.sources.lookups import publish_app_dict, stop_word_set as build_stop_words
from adsight.sources.tables import read_table


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 85-column log rows from the raw lines, keyed by ``line_id``."""
    lines = read_table(spark, data_dir, "log_lines")
    return ingest_lines(lines, "line", keep=["line_id"])


def log_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines ingest drops, with their field count."""
    lines = read_table(spark, data_dir, "log_lines").select("line_id", "file_name", "line")
    return ingest_rejects(lines, "line")


LOG_INGEST_REJECTS_SQL = """
SELECT line_id, file_name, line, (length(line) - length(replace(line, ',', '')) + 1)::INT AS n_fields
FROM log_lines
WHERE length(line) - length(replace(line, ',', '')) + 1 < 85 OR length(line) < 85
"""


def save_log_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed log as Snappy Parquet at ``out_dir/log`` and the rejected lines to
    the quarantine folder beside it, ``out_dir/rejects``."""
    log_ingest(spark, data_dir).write.option("compression", "snappy").parquet(f"{out_dir}/log")
    log_ingest_rejects(spark, data_dir).write.parquet(f"{out_dir}/rejects")


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App id to name from the tab-separated dictionary lines; later lines win."""
    return build_dictionary(read_table(spark, data_dir, "app_dict_lines"))


APP_DICTIONARY_SQL = """
SELECT appid, arg_max(appname, line_no) AS appname FROM (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5)
WHERE appid <> '' GROUP BY appid
"""


def publish_dictionary(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Upsert the dictionary into the snapshot store at ``store`` as a new snapshot and
    return that snapshot. Earlier snapshots stay readable."""
    previous = sinks.latest_version(spark, store)
    snapshot = publish_app_dict(previous, app_dictionary(spark, data_dir))
    # Materialise before appending to the same store the input was read from.
    staged = scratch_path(spark, "app-dict-stage")
    snapshot.write.parquet(staged)
    sinks.write_version(spark.read.parquet(staged), store)
    return sinks.latest_version(spark, store)


def app_dict_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dictionary into a fresh store under the checkpoint folder and return
    the new snapshot (with no previous snapshot it equals the dictionary)."""
    return publish_dictionary(spark, data_dir, scratch_path(spark, "app-dict-store"))


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact stop words."""
    return build_stop_words(read_table(spark, data_dir, "stop_words"))


STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

APP_DICT_PUBLISH_SQL = APP_DICTIONARY_SQL
LOG_INGEST_SQL = parsed_lines("log_lines", "line", keep=("line_id",))
