"""Ad click prediction: category codes, feature vectors, boosted trees, saved models.

Ten categorical fields (positions 5 to 14 of an impression) share one code space:
every distinct (position, value) gets a consecutive code ordered by position, then
value (null first).  Codes are looked up with broadcast joins, smallest field first,
while the counted entries fit the bound.  Each field beyond it (device ids and ips
grow with the table) takes one shuffle join of whole impressions, in which values
found on more than 0.1% of rows (one device id covers most rows) are spread out.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import clamp_negative, composite_key
from lodestar.operators.features import category_codes, split_side
from lodestar.operators.ordering import DEFAULT_BROADCAST_ROWS
from lodestar.session import ensure_checkpoint_dir, run_dir
from lodestar.tables import read_table

CATEGORICAL = ["site_id", "site_domain", "site_category", "app_id", "app_domain", "app_category",
               "device_id", "device_ip", "device_model", "device_type"]
NUMERIC = ["device_conn_type", "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
FIRST_POSITION = 5
TRAIN_SHARE = 0.8
SPLIT_SEED = 42
MODEL_SEED = 7
HOT_SHARE = 0.001  # values on more than 0.1% of rows are looked up in a broadcast (at most 1,000 per field)
SPREAD = 10_000  # places over which the rows of one frequent value are spread


def distinct_impressions(df: DataFrame) -> DataFrame:
    """Rows sharing an id are copies; keep one, with only the columns the model uses."""
    return df.select("id", "click", *CATEGORICAL, *NUMERIC).dropDuplicates(["id"])


def category_dictionary(df: DataFrame) -> DataFrame:
    return category_codes(df, CATEGORICAL, FIRST_POSITION)


def encode(df: DataFrame, dictionary: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace the categorical fields by their codes; values missing from the dictionary get
    one reserved code (one past the last).  Returns id, click, codes array<double>, nums."""
    counted = {r["position"]: r["count"] for r in dictionary.groupBy("position").count().collect()}
    reserved = float(sum(counted.values()))
    sizes = [counted.get(FIRST_POSITION + i, 0) for i in range(len(CATEGORICAL))]
    by_size = sorted(range(len(CATEGORICAL)), key=sizes.__getitem__)
    n_small = sum(total <= max_broadcast_rows for total in accumulate(sizes[i] for i in by_size))
    small, large = by_size[:n_small], by_size[n_small:]
    nums = clamp_negative(F.array(*[F.col(c).cast("double") for c in NUMERIC])).alias("nums")
    values = df.select("id", "click", nums, *[F.col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(CATEGORICAL)])
    entries = [dictionary.where(F.col("position") == FIRST_POSITION + i)
               .select(F.col("position").alias(f"_p{i}"), F.col("value").alias(f"_v{i}"), F.col("code").cast("double").alias(f"_c{i}"))
               for i in range(len(CATEGORICAL))]
    out = values
    for i in small:
        out = out.join(F.broadcast(entries[i]), F.col(f"_s{i}").eqNullSafe(F.col(f"_v{i}")), "left").drop(f"_s{i}", f"_p{i}", f"_v{i}")
    hot_rows = max(1, int(df.count() * HOT_SHARE)) if large else 0
    for i in large:
        out = _look_up_shuffled(out, i, entries[i], values.groupBy(f"_s{i}").count().where(F.col("count") > hot_rows))
    codes = F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit(reserved)) for i in range(len(CATEGORICAL))])
    return out.select("id", "click", codes.alias("codes"), "nums")


def _look_up_shuffled(df: DataFrame, i: int, entries: DataFrame, hot: DataFrame) -> DataFrame:
    """Replace field ``i`` (``_s<i>``) by its code (``_c<i>``) with a shuffle join; ``hot`` holds its frequent values.

    Frequent values are looked up in a broadcast first. Their rows then join under negative positions, which no entry
    has, so that they spread over all partitions.
    """
    value, position, entry, code = f"_s{i}", f"_p{i}", f"_v{i}", f"_c{i}"
    frequent = entries.join(F.broadcast(hot), F.col(entry).eqNullSafe(F.col(value))).select(
        F.col(entry).alias("_hot"), F.col(code).alias("_hot_code"))
    tagged = df.join(F.broadcast(frequent), F.col(value).eqNullSafe(F.col("_hot")), "left").withColumn(
        "_place", F.when(F.col("_hot_code").isNull(), F.lit(FIRST_POSITION + i)).otherwise(-1 - F.pmod(F.hash("id"), F.lit(SPREAD))))
    joined = tagged.join(entries, (F.col("_place") == F.col(position)) & F.col(value).eqNullSafe(F.col(entry)), "left")
    return joined.withColumn(code, F.coalesce("_hot_code", code)).drop(value, position, entry, "_hot", "_hot_code", "_place")


def feature_vectors(encoded: DataFrame) -> DataFrame:
    """label = click; features = ten codes then nine clamped numbers, all doubles."""
    return encoded.select("id", F.col("click").cast("double").alias("label"),
                          F.concat("codes", "nums").alias("features"))


def category_dictionary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive codes for every distinct value of the ten categorical ad fields."""
    return category_dictionary(read_table(spark, folder, "ad_impressions"))


def click_feature_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Label and 19-number feature vector per distinct impression."""
    imps = distinct_impressions(read_table(spark, folder, "ad_impressions"))
    return feature_vectors(encode(imps, category_dictionary(imps)))


def classifier() -> GBTClassifier:
    """Ten boosted trees of depth 10 for two classes; no feature is declared categorical.

    Leaves need at least 20 training rows, which keeps deep trees from memorising
    the high-cardinality codes (device ip and id).
    """
    return GBTClassifier(featuresCol="vec", labelCol="label", maxIter=10, maxDepth=10, seed=MODEL_SEED,
                         minInstancesPerNode=20)


def _as_vectors(features: DataFrame) -> DataFrame:
    return features.withColumn("vec", array_to_vector("features"))


def train_click_model(imps: DataFrame):
    """Split by id (80/20), learn codes on the training side only, fit the trees.

    Returns (model, dictionary, train_ids, test_ids) with the sides as id tables.
    """
    ensure_checkpoint_dir(imps.sparkSession)
    # Copies are dropped and codes looked up once, however often the training reads its rows.
    sided = imps.withColumn("side", split_side("id", TRAIN_SHARE, SPLIT_SEED)).checkpoint(eager=True)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    dictionary = category_dictionary(train)
    features = _as_vectors(feature_vectors(encode(train, dictionary))).select("label", "vec").checkpoint(eager=True)
    model = classifier().fit(features)
    return model, dictionary, train, test


def score(model: GBTClassificationModel, imps: DataFrame, dictionary: DataFrame) -> DataFrame:
    scored = model.transform(_as_vectors(feature_vectors(encode(imps, dictionary))))
    return scored.select("id", F.col("label").cast("int").alias("click"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def click_prediction_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side predictions; the test error is saved next to them."""
    out = run_dir(spark, "click_prediction")
    imps = distinct_impressions(read_table(spark, folder, "ad_impressions"))
    model, dictionary, _, test = train_click_model(imps)
    score(model, test, dictionary).select("id", "click", "prediction", "probability").write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    error = result.agg(F.avg((F.col("prediction") != F.col("click")).cast("double"))).first()[0]
    spark.createDataFrame([(json.dumps({"test_error": error}),)], "value string").coalesce(1) \
        .write.text(f"{out}/metrics")
    return result


def click_rate_subtotals(imps: DataFrame, by: Sequence[str] = ("site_category", "app_category", "device_type")) -> DataFrame:
    """Impressions, clicks and click rate for every choice of the columns ``by``, from all of them down to none.

    ``level`` names the chosen columns; the others are null. Copies of an impression count once. Impressions are
    summed for all columns together first, so only these sums are multiplied by the number of choices.
    """
    sums = imps.select("id", "click", *by).dropDuplicates(["id"]).groupBy(*by).agg(
        F.count("*").alias("impressions"), F.count_if(F.col("click") == 1).alias("clicks"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    total = sums.cube(*by).agg(level.alias("level"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    # Even an empty table has a grand total, of nothing; it is left out.
    return total.where("impressions > 0").select("level", *by, "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("click_rate"))


def click_rate_subtotals_query(spark: SparkSession, folder: str) -> DataFrame:
    """The click rate by site category, app category and device type, with all subtotals."""
    return click_rate_subtotals(read_table(spark, folder, "ad_impressions"))


def placement_hours(df: DataFrame) -> DataFrame:
    """For each pair of site and app, its impressions and clicks in the 24 hours of the day, as two lists.

    Rows with the same id count once. Rows whose ``hour`` is not YYMMDDHH in ASCII digits are left out.
    """
    shown = df.select("id", "site_id", "app_id", "hour", "click").dropDuplicates(["id"]).where(
        F.col("hour").rlike(r"\A[0-9]{6}([01][0-9]|2[0-3])\z"))
    hourly = shown.groupBy("site_id", "app_id", F.substring("hour", 7, 2).cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("click") == 1).alias("clicks"))
    by_hour = lambda c: F.map_from_entries(F.collect_list(F.struct("h", c))).alias(c)
    day = lambda c: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at(F.col(c), h), F.lit(0))).alias(c)
    return hourly.groupBy("site_id", "app_id").agg(by_hour("impressions"), by_hour("clicks")).select(
        "site_id", "app_id", composite_key("site_id", "app_id").alias("placement"), day("impressions"), day("clicks"))


def placement_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    """At which hours of the day each ad placement is shown and clicked."""
    return placement_hours(read_table(spark, folder, "ad_impressions"))


def save_click_model(model: GBTClassificationModel, dictionary: DataFrame, path: str) -> None:
    """Save the trees, their text description and the code dictionary under one folder."""
    model.write().save(f"{path}/model")
    dictionary.write.parquet(f"{path}/dictionary")
    spark = dictionary.sparkSession
    spark.createDataFrame([(model.toDebugString,)], "value string").coalesce(1) \
        .write.text(f"{path}/trees")


def load_click_model(spark: SparkSession, path: str):
    return GBTClassificationModel.load(f"{path}/model"), spark.read.parquet(f"{path}/dictionary")


def click_model_rescore_query(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, reload in a fresh session and score every distinct impression."""
    out = run_dir(spark, "click_model")
    imps = distinct_impressions(read_table(spark, folder, "ad_impressions"))
    model, dictionary, _, _ = train_click_model(imps)
    save_click_model(model, dictionary, out)
    fresh = spark.newSession()
    loaded, loaded_dictionary = load_click_model(fresh, out)
    # The look-up of codes reads its rows several times; copies are dropped once.
    again = distinct_impressions(read_table(fresh, folder, "ad_impressions")).checkpoint(eager=True)
    score(loaded, again, loaded_dictionary).select("id", "prediction", "probability") \
        .write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


CATEGORY_DICTIONARY_SQL = "WITH p AS (" + " UNION ".join(
    f"SELECT {FIRST_POSITION + i} AS position, CAST({c} AS VARCHAR) AS value FROM ad_impressions"
    for i, c in enumerate(CATEGORICAL)
) + ") SELECT CAST(position AS INTEGER) AS position, value, " \
    "row_number() OVER (ORDER BY position, value NULLS FIRST) - 1 AS code FROM p"

CLICK_FEATURE_VECTORS_SQL = "WITH d AS (" + CATEGORY_DICTIONARY_SQL + \
    "), i AS (SELECT DISTINCT ON (id) * FROM ad_impressions) SELECT i.id, CAST(i.click AS DOUBLE) AS label, [" + \
    ", ".join(f"(SELECT CAST(code AS DOUBLE) FROM d WHERE d.position = {FIRST_POSITION + k} "
              f"AND d.value IS NOT DISTINCT FROM CAST(i.{c} AS VARCHAR))" for k, c in enumerate(CATEGORICAL)) + \
    ", " + ", ".join(f"CAST(greatest(i.{c}, 0) AS DOUBLE)" for c in NUMERIC) + "] AS features FROM i"

CLICK_RATE_SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(site_category) = 0 THEN 'site_category' END,
                 CASE WHEN grouping(app_category) = 0 THEN 'app_category' END, CASE WHEN grouping(device_type) = 0 THEN 'device_type' END) AS level,
       site_category, app_category, device_type, count(*) AS impressions, count(*) FILTER (WHERE click = 1) AS clicks,
       count(*) FILTER (WHERE click = 1) / count(*) AS click_rate
FROM (SELECT DISTINCT ON (id) * FROM ad_impressions) GROUP BY CUBE (site_category, app_category, device_type)
"""

_HOURS = range(24)
PLACEMENT_HOURS_SQL = f"""
SELECT site_id, app_id, site_id || '::' || app_id AS placement,
       [{", ".join(f"count(*) FILTER (WHERE h = {h})" for h in _HOURS)}] AS impressions,
       [{", ".join(f"count(*) FILTER (WHERE h = {h} AND click = 1)" for h in _HOURS)}] AS clicks
FROM (SELECT DISTINCT ON (id) *, TRY_CAST(right(hour, 2) AS INTEGER) AS h FROM ad_impressions)
WHERE regexp_full_match(hour, '[0-9]{{6}}([01][0-9]|2[0-3])') GROUP BY ALL
"""
