"""Historical pair jobs: aligned BTC/ETH minutes, their feature and
training tables, and the projections, splits and lookups built on them.

Each public function takes a Spark session and the folder holding the
landed tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.messages import feature_payload as payload_expr
from tickline.functions.numbers import pair_ratio as ratio_expr
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds, utc_date
from tickline.operators import bars as bar_ops
from tickline.operators import series
from tickline.operators.models import assemble
from tickline.operators.sequence import DAY_MS, chronological_split as split_rows
from tickline.plans.oracle import clean_bars_sql, ms_timestamp_sql
from tickline.schemas import FEATURES
from tickline.session import fresh_path, materialize
from tickline.sources.landed import read_table
from tickline.sources.sinks import read_partitions, write_partitions


def features_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, written to the checkpoint folder so that the jobs
    stacked on it start from files rather than from its window plan."""
    return materialize(bar_ops.historical_features(read_table(spark, tables_dir, "kline_bars")))


def training_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table (features, lags, split), checkpointed likewise."""
    return materialize(series.training_rows(features_from(spark, tables_dir)))


def historical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BTC/ETH one-minute feature table from landed candles, written
    partitioned by UTC date (a rerun replaces the dates it writes) and read
    back."""
    path = fresh_path(spark, "feature-table")
    store_features(spark, bar_ops.historical_features(read_table(spark, tables_dir, "kline_bars")), path)
    return read_partitions(spark, path, FEATURE_TABLE).select(*bar_ops.FEATURE_TABLE_COLUMNS)


_PAIR_SQL = f"""
clean AS ({clean_bars_sql(["close", "volume"], ["BTCUSDT", "ETHUSDT"])}),
pair AS (
  SELECT b.open_time, b.close AS BTC_close, b.volume AS BTC_volume,
         e.close AS ETH_close, e.volume AS ETH_volume
  FROM clean b JOIN clean e ON b.open_time = e.open_time
  WHERE b.symbol = 'BTCUSDT' AND e.symbol = 'ETHUSDT'
)"""

HISTORICAL_FEATURES_SQL = f"""
WITH {_PAIR_SQL},
feat AS (
  SELECT *,
    CASE WHEN lag(BTC_close) OVER o <> 0 THEN BTC_close / lag(BTC_close) OVER o - 1 END AS BTC_price_change,
    CASE WHEN lag(ETH_close) OVER o <> 0 THEN ETH_close / lag(ETH_close) OVER o - 1 END AS ETH_price_change,
    CASE WHEN count(BTC_close) OVER r = 3 THEN max(BTC_close) OVER r - min(BTC_close) OVER r END AS BTC_volatility,
    CASE WHEN count(ETH_close) OVER r = 3 THEN max(ETH_close) OVER r - min(ETH_close) OVER r END AS ETH_volatility,
    CASE WHEN ETH_close <> 0 THEN BTC_close / ETH_close END AS BTC_ETH_ratio
  FROM pair
  WINDOW o AS (ORDER BY open_time), r AS (ORDER BY open_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT {ms_timestamp_sql("open_time")} AS timestamp, BTC_close, BTC_volume, ETH_close, ETH_volume,
       BTC_price_change, ETH_price_change, BTC_volatility, ETH_volatility, BTC_ETH_ratio,
       open_time // 1000 AS time_numeric
FROM feat
WHERE BTC_close IS NOT NULL AND BTC_volume IS NOT NULL AND ETH_close IS NOT NULL
  AND ETH_volume IS NOT NULL AND BTC_price_change IS NOT NULL AND ETH_price_change IS NOT NULL
  AND BTC_volatility IS NOT NULL AND ETH_volatility IS NOT NULL AND BTC_ETH_ratio IS NOT NULL
"""


TRAINING_COLUMNS = [
    "timestamp", "time_numeric", "BTC_close", "BTC_volume", "ETH_close", "ETH_volume",
    "BTC_price_change", "ETH_price_change", "BTC_volatility", "ETH_volatility",
    "BTC_ETH_ratio", "BTC_lag_1", "BTC_lag_3", "ETH_lag_1", "ETH_lag_3", "split",
]


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with one- and three-row close lags and a chronological
    80/20 train/test label."""
    return training_from(spark, tables_dir).select(*TRAINING_COLUMNS)


_LAGGED_SQL = f"""
lagged AS (
  SELECT *, lag(BTC_close, 1) OVER o AS BTC_lag_1, lag(BTC_close, 3) OVER o AS BTC_lag_3,
            lag(ETH_close, 1) OVER o AS ETH_lag_1, lag(ETH_close, 3) OVER o AS ETH_lag_3
  FROM ({HISTORICAL_FEATURES_SQL}) WINDOW o AS (ORDER BY time_numeric)
),
kept AS (
  SELECT *, row_number() OVER (ORDER BY time_numeric) - 1 AS idx, count(*) OVER () AS n
  FROM lagged
  WHERE BTC_lag_1 IS NOT NULL AND BTC_lag_3 IS NOT NULL AND ETH_lag_1 IS NOT NULL
    AND ETH_lag_3 IS NOT NULL
),
training AS (
  SELECT {", ".join(TRAINING_COLUMNS[:-1])},
    CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM kept
)"""

TRAINING_TABLE_SQL = f"WITH {_LAGGED_SQL} SELECT * FROM training"


def pair_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BTC and ETH clean bars aligned on open time (nulls kept)."""
    wide = bar_ops.align_assets(read_table(spark, tables_dir, "kline_bars"))
    return wide.select(
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        "BTC_close", "BTC_volume", "ETH_close", "ETH_volume",
    )


PAIR_ALIGN_SQL = f"""
WITH {_PAIR_SQL}
SELECT {ms_timestamp_sql("open_time")} AS timestamp, BTC_close, BTC_volume, ETH_close, ETH_volume
FROM pair
"""


def pair_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BTC_close / ETH_close for every aligned minute."""
    return pair_align(spark, tables_dir).select(
        "timestamp", "BTC_close", "ETH_close",
        ratio_expr("BTC_close", "ETH_close").alias("BTC_ETH_ratio"),
    )


PAIR_RATIO_SQL = f"""
WITH {_PAIR_SQL}
SELECT {ms_timestamp_sql("open_time")} AS timestamp, BTC_close, ETH_close,
  CASE WHEN ETH_close <> 0 THEN BTC_close / ETH_close END AS BTC_ETH_ratio
FROM pair
"""


def complete_pair_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned minutes with both closes present, keyed by time_numeric."""
    wide = bar_ops.align_assets(read_table(spark, tables_dir, "kline_bars"), measures=["close"])
    return series.complete_minutes(wide).select(
        epoch_seconds("open_time").alias("time_numeric"), "BTC_close", "ETH_close"
    )


def history_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete minute with its three latest earlier complete minutes."""
    return series.history_enrich(complete_pair_minutes(spark, tables_dir))


_COMPLETE_SQL = f"""
{_PAIR_SQL},
complete AS (
  SELECT open_time // 1000 AS time_numeric, BTC_close, ETH_close FROM pair
  WHERE BTC_close IS NOT NULL AND ETH_close IS NOT NULL
)"""

HISTORY_ENRICH_SQL = f"""
WITH {_COMPLETE_SQL},
h AS (
  SELECT time_numeric, BTC_close, ETH_close,
    lag(time_numeric, 1) OVER o AS t1, lag(BTC_close, 1) OVER o AS b1, lag(ETH_close, 1) OVER o AS e1,
    lag(time_numeric, 2) OVER o AS t2, lag(BTC_close, 2) OVER o AS b2, lag(ETH_close, 2) OVER o AS e2,
    lag(time_numeric, 3) OVER o AS t3, lag(BTC_close, 3) OVER o AS b3, lag(ETH_close, 3) OVER o AS e3
  FROM complete WINDOW o AS (ORDER BY time_numeric)
)
SELECT time_numeric, BTC_close, ETH_close,
  [{{'time_numeric': t1, 'BTC_close': b1, 'ETH_close': e1}},
   {{'time_numeric': t2, 'BTC_close': b2, 'ETH_close': e2}},
   {{'time_numeric': t3, 'BTC_close': b3, 'ETH_close': e3}}] AS history
FROM h WHERE t3 IS NOT NULL
"""


def flatten_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """history_enrich rows as four rows each: the minute (pos 0) and its
    history entries (pos 1-3, newest first)."""
    enriched = series.history_enrich(complete_pair_minutes(spark, tables_dir))
    current = F.struct("time_numeric", "BTC_close", "ETH_close")
    exploded = enriched.select(
        F.col("time_numeric").alias("anchor"),
        F.posexplode(F.concat(F.array(current), F.col("history"))).alias("pos", "entry"),
    )
    return exploded.select(
        "anchor",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.time_numeric").alias("time_numeric"),
        F.col("entry.BTC_close").alias("BTC_close"),
        F.col("entry.ETH_close").alias("ETH_close"),
    )


FLATTEN_HISTORY_SQL = f"""
WITH {_COMPLETE_SQL},
h AS (
  SELECT time_numeric, BTC_close, ETH_close,
    lag(time_numeric, 1) OVER o AS t1, lag(BTC_close, 1) OVER o AS b1, lag(ETH_close, 1) OVER o AS e1,
    lag(time_numeric, 2) OVER o AS t2, lag(BTC_close, 2) OVER o AS b2, lag(ETH_close, 2) OVER o AS e2,
    lag(time_numeric, 3) OVER o AS t3, lag(BTC_close, 3) OVER o AS b3, lag(ETH_close, 3) OVER o AS e3
  FROM complete WINDOW o AS (ORDER BY time_numeric)
)
SELECT time_numeric AS anchor, 0 AS pos, time_numeric, BTC_close, ETH_close FROM h WHERE t3 IS NOT NULL
UNION ALL SELECT time_numeric, 1, t1, b1, e1 FROM h WHERE t3 IS NOT NULL
UNION ALL SELECT time_numeric, 2, t2, b2, e2 FROM h WHERE t3 IS NOT NULL
UNION ALL SELECT time_numeric, 3, t3, b3, e3 FROM h WHERE t3 IS NOT NULL
"""


def serving_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live path's forward-looking lags on complete minutes."""
    return series.serving_lags(complete_pair_minutes(spark, tables_dir))


SERVING_LAGS_SQL = f"""
WITH {_COMPLETE_SQL},
s AS (
  SELECT time_numeric, BTC_close, ETH_close,
    lead(BTC_close, 1) OVER o AS BTC_lag_1, lead(BTC_close, 3) OVER o AS BTC_lag_3,
    lead(ETH_close, 1) OVER o AS ETH_lag_1, lead(ETH_close, 3) OVER o AS ETH_lag_3
  FROM complete WINDOW o AS (ORDER BY time_numeric)
)
SELECT * FROM s WHERE BTC_lag_3 IS NOT NULL
"""


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """time_numeric and 'train' for the earliest 80% of feature rows, else 'test'."""
    feats = features_from(spark, tables_dir).select("time_numeric")
    return split_rows(
        feats.withColumn("_ms", F.col("time_numeric") * 1000),
        order=["time_numeric"], time_col="_ms", width=DAY_MS, fraction=0.8,
    ).select("time_numeric", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT time_numeric,
  CASE WHEN row_number() OVER (ORDER BY time_numeric) - 1 < floor(0.8 * count(*) OVER ())
       THEN 'train' ELSE 'test' END AS split
FROM ({HISTORICAL_FEATURES_SQL})
"""


def holdout_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lagged feature rows EXCEPT DISTINCT the training rows."""
    training = training_from(spark, tables_dir)
    everything = training.drop("split")
    train = training.where(F.col("split") == "train").drop("split")
    return everything.subtract(train).select(*TRAINING_COLUMNS[:-1])


HOLDOUT_EXCEPT_SQL = f"""
WITH {_LAGGED_SQL}
SELECT {", ".join(TRAINING_COLUMNS[:-1])} FROM training
EXCEPT
SELECT {", ".join(TRAINING_COLUMNS[:-1])} FROM training WHERE split = 'train'
"""


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the training table: all, train and test (one pass)."""
    counts = training_from(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return counts.select(
        F.expr("stack(3, 'all', `all`, 'train', `train`, 'test', `test`) AS (split, count)")
    ).select("split", F.col("count").cast("long"))


SPLIT_COUNTS_SQL = f"""
WITH {_LAGGED_SQL}
SELECT 'all' AS split, count(*) AS count FROM training
UNION ALL SELECT 'train', count(*) FROM training WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM training WHERE split = 'test'
"""


def earliest_n(spark: SparkSession, tables_dir: str, n: int = 700) -> DataFrame:
    """The ``n`` earliest training-split rows (a top-k, not a global sort)."""
    train = training_from(spark, tables_dir).where(F.col("split") == "train")
    return train.orderBy("time_numeric").limit(n).select(*TRAINING_COLUMNS)


EARLIEST_N_SQL = f"""
WITH {_LAGGED_SQL}
SELECT * FROM training WHERE split = 'train' ORDER BY time_numeric LIMIT 700
"""


def stored_features(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The rows of a stored feature table whose ``time_numeric`` is among
    ``keys``.  Only the dates of the keys are read."""
    dates = keys.select(utc_date(F.col("time_numeric") * 1000)).distinct().collect()
    table = read_partitions(spark, path, FEATURE_TABLE).where(F.col("date").isin([d[0] for d in dates]))
    return table.join(keys, "time_numeric", "left_semi").select(*bar_ops.FEATURE_TABLE_COLUMNS)


def point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feature rows for every minute some model scored."""
    path = fresh_path(spark, "feature-table")
    store_features(spark, bar_ops.historical_features(read_table(spark, tables_dir, "kline_bars")), path)
    return stored_features(spark, path, read_table(spark, tables_dir, "prediction_log").select("time_numeric"))


POINT_LOOKUP_SQL = f"""
SELECT * FROM ({HISTORICAL_FEATURES_SQL})
WHERE time_numeric IN (SELECT time_numeric FROM prediction_log)
"""


def feature_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, the twelve model features in order, the label and the split."""
    return training_from(spark, tables_dir).select("time_numeric", *FEATURES, "BTC_close", "split")


FEATURE_SELECT_SQL = f"""
WITH {_LAGGED_SQL}
SELECT time_numeric, {", ".join(FEATURES)}, BTC_close, split FROM training
"""


def feature_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's features as a JSON scoring request body."""
    return training_from(spark, tables_dir).select(
        "time_numeric", payload_expr(FEATURES).alias("payload")
    )


def horizon_label(spark: SparkSession, tables_dir: str, horizon: int = 1) -> DataFrame:
    """Training rows labelled with the BTC close ``horizon`` rows later,
    re-split 80/20."""
    return series.horizon_labels(training_from(spark, tables_dir), horizon=horizon)


HORIZON_LABEL_SQL = f"""
WITH {_LAGGED_SQL},
h AS (SELECT time_numeric, BTC_close, lead(BTC_close, 1) OVER (ORDER BY time_numeric) AS label
      FROM training),
k AS (SELECT *, row_number() OVER (ORDER BY time_numeric) - 1 AS idx, count(*) OVER () AS n
      FROM h WHERE label IS NOT NULL)
SELECT time_numeric, BTC_close, label,
  CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM k
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """time_numeric, split, label and the twelve features as one array."""
    return assemble(training_from(spark, tables_dir)).select(
        "time_numeric", "split", F.col("BTC_close").alias("label"), "features"
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {_LAGGED_SQL}
SELECT time_numeric, split, BTC_close AS label, [{", ".join(FEATURES)}] AS features FROM training
"""

FEATURE_TABLE = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        *[
            T.StructField(c, T.DoubleType())
            for c in bar_ops.FEATURE_TABLE_COLUMNS[1:-1]
        ],
        T.StructField("time_numeric", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def typed_features(features: DataFrame) -> DataFrame:
    """Feature rows in the declared schema, with their UTC date."""
    return features.select(
        *[F.col(f.name).cast(f.dataType) for f in FEATURE_TABLE.fields if f.name != "date"],
        utc_date(F.col("time_numeric") * 1000).alias("date"),
    )


def store_features(spark: SparkSession, features: DataFrame, path: str) -> None:
    """Writes the feature table, typed to its declared schema, partitioned
    by UTC date; a rerun replaces the dates it writes and nothing else."""
    write_partitions(typed_features(features), path, ["date"])


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the feature table twice over the same input and reads it back:
    each row appears once."""
    path = fresh_path(spark, "features")
    feats = features_from(spark, tables_dir)
    store_features(spark, feats, path)
    store_features(spark, feats, path)
    return read_partitions(spark, path, FEATURE_TABLE)


TABLE_APPEND_SQL = f"""
SELECT *, CAST(timestamp AS DATE) AS date FROM ({HISTORICAL_FEATURES_SQL})
"""
