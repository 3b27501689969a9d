"""Building the feature table and preprocessing it for training."""

from pyspark.sql import DataFrame, SparkSession

from tenura.ml import encoding, splitting
from tenura.ml.encoding import NUMERIC_INPUTS, TEXT_INPUTS, Encoding, with_label
from tenura.ml.scaling import Scaling
from tenura.operators.features import tenure_bucket
from tenura.operators.joins import join_on_key
from tenura.operators.tables import SubscriberTables
from tenura.plans import modelling, updating
from tenura.queries.common import (
    LATEST_CHANGES_SQL,
    cleaned_sql,
    create_store_with_features,
    features_sql,
    create_temp_store,
    read_features,
    read_subscribers,
)
from tenura.schema import KEY, LABEL, RECORD_COLUMNS
from tenura.sources.parquet_files import read_table
from tenura.sources.scratch import materialize, staged
from tenura.sources.store import Output

VOCABULARY = Output("preparation/vocabulary", "one_hot_vocabulary")
FEATURE_NAMES = Output("preparation/feature_names", "design_matrix")
SCALING = Output("preparation/scaling", "standardize_features")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the subscriber tables, derive seven features per row, and save the result with a CSV copy."""
    return modelling.build_features(
        create_temp_store(spark), read_subscribers(spark, data_dir)
    )


BUILD_FEATURE_TABLE_SQL = f"SELECT * FROM {features_sql()}"


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and incrementally refresh it from the change feed."""
    store = create_temp_store(spark)
    modelling.build_features(store, read_subscribers(spark, data_dir))
    return updating.refresh_features(
        store, read_table(spark, data_dir, "subscriber_feed")
    )


REFRESH_FEATURE_TABLE_SQL = f"""
WITH latest AS {LATEST_CHANGES_SQL}, records AS (SELECT {", ".join(RECORD_COLUMNS)} FROM latest WHERE op <> 'delete')
SELECT * FROM {features_sql()} ANTI JOIN latest USING (customer_id)
UNION ALL BY NAME SELECT * FROM {features_sql("records")}"""


def label_and_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary label and the ten numeric model inputs, imputing nulls with zero."""
    return encoding.label_and_impute(read_features(spark, data_dir))


_LABEL = "coalesce(churn = 'Yes', false)::BIGINT AS label"
LABEL_AND_IMPUTE_SQL = f"""
SELECT customer_id, {_LABEL}, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in NUMERIC_INPUTS)}
FROM {features_sql()}"""


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the one-hot vocabulary, which maps each string input's levels to dummy columns."""
    with create_temp_store(spark).update() as txn:
        return txn.write(
            VOCABULARY,
            encoding.vocabulary(_with_tenure_bucket(read_subscribers(spark, data_dir))),
        )


def _with_tenure_bucket(tables: SubscriberTables) -> SubscriberTables:
    return tables._replace(
        customers=tables.customers.withColumn("tenure_bucket", tenure_bucket())
    )


_LEVELS = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, {name} AS level, count(*) AS row_count,
       {name} > min({name}) OVER () AS is_dummy FROM wide WHERE {name} IS NOT NULL GROUP BY {name}"""
    for position, name in enumerate(TEXT_INPUTS)
)
ONE_HOT_VOCABULARY_SQL = f"""
WITH wide AS MATERIALIZED {features_sql()}
SELECT column_name, level, row_count, if(is_dummy, column_name || '_' || level, NULL) AS dummy_name,
       if(is_dummy, 9 + row_number() OVER (PARTITION BY is_dummy ORDER BY position, level), NULL) AS feature_index
FROM ({_LEVELS})"""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feature table as a labeled numeric matrix with no nulls, and save the feature names."""
    features_df = materialize(read_features(spark, data_dir), "features")
    encoder = Encoding.learn(features_df)
    with create_temp_store(spark).update() as txn:
        txn.write(FEATURE_NAMES, encoder.feature_table(spark))
    return encoder.design_matrix(features_df)


_DUMMY_LEVELS = ", ".join(
    f"list_sort(list_distinct(list({name})))[2:] AS {name}_levels"
    for name in TEXT_INPUTS
)
_DUMMIES = " || ".join(
    f"[coalesce({name} = level, false)::DOUBLE FOR level IN {name}_levels]"
    for name in TEXT_INPUTS
)
DESIGN_MATRIX_SQL = f"""
WITH wide AS MATERIALIZED (SELECT *, 0 AS whole_table FROM {features_sql()})
SELECT customer_id, {_LABEL},
       [{", ".join(f"coalesce({name}, 0)::DOUBLE" for name in NUMERIC_INPUTS)}] || {_DUMMIES} AS features
FROM wide JOIN (SELECT whole_table, {_DUMMY_LEVELS} FROM wide GROUP BY whole_table) USING (whole_table)"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every column of the design matrix, and save the means and scales for scoring."""
    features_df = materialize(read_features(spark, data_dir), "features")
    encoder = Encoding.learn(features_df)
    encoded_df = encoder.encode(with_label(features_df))
    scaler = Scaling.learn(encoded_df, encoder)
    with create_temp_store(spark).update() as txn:
        scaler.save(spark, txn.folder(SCALING), encoder)
    return encoded_df.select(KEY, LABEL, scaler.standardized().alias("scaled"))


STANDARDIZE_FEATURES_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT row_no, customer_id, label, unnest(features) AS value, generate_subscripts(features, 1) AS position
    FROM (SELECT *, row_number() OVER () AS row_no FROM ({DESIGN_MATRIX_SQL}))),
statistics AS (
    SELECT position, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM cells GROUP BY position)
SELECT customer_id, label, list((value - mean) / scale ORDER BY position) AS scaled
FROM cells JOIN statistics USING (position) GROUP BY row_no, customer_id, label"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split, stratified by churn label."""
    customers_df, services_df, billing_df = read_subscribers(spark, data_dir)
    labels_df = join_on_key(
        [
            with_label(customers_df).select(KEY, LABEL),
            services_df.select(KEY),
            billing_df.select(KEY),
        ]
    )
    with staged(labels_df, "labels") as labels_df:
        return splitting.stratified_split(labels_df)


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save point-in-time snapshots of active subscribers at each month start, labeled with that month's churn."""
    return modelling.build_snapshots(
        create_store_with_features(spark, data_dir),
        read_table(spark, data_dir, "subscriber_feed"),
    )


MONTHLY_SNAPSHOTS_SQL = f"""
WITH changes AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month,
           make_timestamp(epoch_us(greatest(changed_at, received_at))) AS known_at
    FROM {cleaned_sql("subscriber_feed")}),
months AS (SELECT DISTINCT month AS snapshot_date FROM changes),
latest AS (
    FROM months JOIN changes ON known_at < snapshot_date WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
records AS (SELECT snapshot_date, {", ".join(RECORD_COLUMNS)} FROM latest WHERE op <> 'delete'),
losses AS (
    SELECT DISTINCT month AS snapshot_date, customer_id, 1 AS lost FROM changes WHERE op <> 'delete' AND churn = 'Yes')
SELECT * EXCLUDE (churn, lost), coalesce(lost, 0)::BIGINT AS label
FROM (FROM (FROM months, {features_sql()}) ANTI JOIN latest USING (snapshot_date, customer_id)
      UNION ALL BY NAME FROM {features_sql("records")})
LEFT JOIN losses USING (snapshot_date, customer_id)
WHERE churn IS DISTINCT FROM 'Yes'"""
