"""Jobs that fit, save, apply and audit dictionary encodings and target encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from slotcast.features import recipe
from slotcast.features.model import FeatureModel
from slotcast.models.baselines import OutOfFoldMeans
from slotcast.operators.dictionaries import DictionaryEncoder
from slotcast.operators.folds import replicate_to_other_folds, with_fold
from slotcast.operators.groupings import GROUP_KEYS, stack_groupings
from slotcast.operators.impute import fill_modes, fit_modes
from slotcast.operators.metrics import label_moments, r2_from_moments
from slotcast.operators.skew import repartition_with_salt
from slotcast.operators.target import TargetStatistics, describe_groups
from slotcast.sources.storage import materialize, resolve_output_dir, task_per_file
from slotcast.sources.tables import (
    read_deduplicated_messages,
    read_readings,
    read_table,
    create_small_df,
    spread,
)

# This sketch size gives a relative error of about 0.8% on distinct counts.
_N_REGISTERS = 2**14


def demand_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save demand count, mean, median and standard deviation, globally and for all 13 target-encoded keys."""
    output_path = resolve_output_dir(spark, output_dir, "statistics")
    groupings = recipe.groupings(
        *(encoding.grouping for encoding in recipe.TARGET_FEATURES.values())
    )
    modes = fit_modes(read_readings(spark, data_dir), recipe.MODE_COLUMNS)
    train_df = fill_modes(
        recipe.prepare_labelled(spread(read_table(spark, data_dir, "traffic_train"))),
        modes,
    )
    key_cols = sorted({key for keys in groupings.values() for key in keys})
    TargetStatistics.fit(
        materialize(train_df.select(*key_cols, "demand")), groupings
    ).save(output_path)
    return TargetStatistics.load(spark, output_path).table


def code_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save all 13 dictionaries on the train and test data, returning each entry's code and row count."""
    output_path = resolve_output_dir(spark, output_dir, "dictionaries")
    FeatureModel.fit(
        read_readings(spark, data_dir), list(recipe.DICTIONARY_FEATURES)
    ).dictionaries.save(output_path)
    return DictionaryEncoder.load(spark, output_path).entries


def encode_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each feed message with saved dictionaries, so that codes match those used in training.

    Unseen values get a null code, and unseen geohashes get a frequency of 0.
    """
    output_path = resolve_output_dir(spark, output_dir, "dictionaries")
    features = "geo_frequency geohash_encoded geohash_prefix_5_enc geo_hour_encoded road_type_encoded weather_encoded"
    FeatureModel.fit(read_readings(spark, data_dir), features.split()).save(
        spark, output_path
    )
    return FeatureModel.load(spark, output_path).transform(
        read_deduplicated_messages(spark, data_dir), ["message_id"]
    )


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled keys, single-label keys and unmatched test rows for each location encoding."""
    groupings = recipe.groupings(
        "geo", "geo_hour", "geo_dow", "geo_road", "geo_weather"
    )
    readings_df = read_readings(spark, data_dir)
    imputed_df = fill_modes(
        recipe.prepare_readings(spread(readings_df)),
        fit_modes(readings_df, recipe.MODE_COLUMNS),
    )
    key_counts_df = (
        stack_groupings(imputed_df, groupings, ["is_train", "demand"])
        .groupBy(*GROUP_KEYS)
        .agg(
            count("demand").alias("n_labels"),
            count_if(col("is_train") == 0).alias("n_test"),
        )
        .drop("key_1", "key_2")
    )
    all_groupings_df = create_small_df(
        spark, [(name, 0, 0) for name in groupings], key_counts_df.schema.toDDL()
    )

    n_test = read_table(spark, data_dir, "traffic_test").count()
    has_labels = col("n_labels") > 0
    n_unmatched = n_test - F.sum(when(has_labels, col("n_test")).otherwise(0))
    return (
        key_counts_df.union(all_groupings_df)
        .groupBy("grouping_name")
        .agg(
            count_if(has_labels).alias("n_keys"),
            count_if(col("n_labels") == 1).alias("n_single_keys"),
            n_unmatched.alias("n_test_unmatched"),
            try_divide(n_unmatched, lit(n_test)).alias("unmatched_share"),
        )
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a pseudo-random fold from 0 to 4, deterministic across runs and shared by all models."""
    return with_fold(read_table(spark, data_dir, "traffic_train").select("row_id"))


def out_of_fold_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode geohash and geohash-hour, excluding labels from each training row's own fold to avoid leakage."""
    encodings = {
        name: encoding
        for name, encoding in recipe.TARGET_FEATURES.items()
        if encoding.grouping in ("geo", "geo_hour")
    }
    raw_df = read_table(spark, data_dir, "traffic_train").select(
        "row_id", "geohash", "day_no", "clock", "demand"
    )
    train_df = with_fold(
        recipe.prepare_readings(repartition_with_salt(raw_df, "geohash"))
    )
    train_df = materialize(
        train_df.select("row_id", "fold", "geohash", "hour", "demand")
    )
    with task_per_file(train_df):
        statistics = TargetStatistics.fit_for(
            replicate_to_other_folds(train_df),
            recipe.GROUPINGS,
            encodings,
            within=["fold"],
        )
    return statistics.encode(train_df, encodings).select("row_id", "fold", *encodings)


def encoding_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the in-sample and out-of-fold R2 of each location mean encoding. The gap measures target leakage."""
    groupings = recipe.groupings("geo", "geo_hour", "geo_dow")
    train_df = with_fold(
        recipe.prepare_labelled(spread(read_table(spark, data_dir, "traffic_train")))
    )
    means = OutOfFoldMeans.fit(train_df, groupings)

    sse_aggs, score_structs = [], []
    for name in groupings:
        r2_cols = []
        for mode, predict in (
            ("in_sample", means.in_sample),
            ("out_of_fold", means.out_of_fold),
        ):
            error = coalesce(predict(name, "geo"), lit(0.0)) - col("demand")
            sse_aggs.append(F.sum(error**2).alias(f"{name}_{mode}"))
            r2_cols.append(r2_from_moments(col(f"{name}_{mode}")).alias(f"{mode}_r2"))
        score_structs.append(
            struct(lit(name).alias("grouping_name"), col("n").alias("n_rows"), *r2_cols)
        )
    return (
        means.join(train_df)
        .agg(*label_moments(col("demand")), *sse_aggs)
        .select(inline(array(*score_structs)))
    )


def approx_demand_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median demand by geohash, hour, time slot, weekday and overall, in one pass within 0.1% rank error."""
    train_df = recipe.prepare_readings(
        spread(read_table(spark, data_dir, "traffic_train"))
    )
    stats_df = describe_groups(
        train_df, recipe.groupings("geo", "hour", "timeslot", "dow"), exact=False
    )
    return stats_df.select(
        "grouping_name", col("key_1").alias("group_key"), "n_labels", "demand_median"
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each location dictionary in one scan, without the shuffle needed to build it.

    Uses a MinHash-style sketch: each key hashes to a register and a value between 0 and 1, and each register keeps
    its minimum. More distinct keys give smaller minima. Duplicates and row order do not affect the estimate.
    """
    groupings = recipe.groupings(
        "geo", "prefix4", "prefix5", "geo_hour", "geo_dow", "geo_road", "geo_weather"
    )
    # xxhash64 skips nulls, so hash the null flags too in order to treat null as a distinct value.
    hashes = array(
        *(xxhash64(*keys, *map(isnull, keys)) for keys in groupings.values())
    )
    hashes_df = recipe.prepare_readings(read_readings(spark, data_dir)).select(
        posexplode(hashes).alias("grouping_no", "hash")
    )
    registers_df = hashes_df.groupBy(
        "grouping_no", pmod("hash", _N_REGISTERS).alias("register")
    ).agg(F.min(shiftrightunsigned("hash", 32)).alias("lowest"))
    all_groupings_df = create_small_df(
        spark, [(i,) for i in range(len(groupings))], "grouping_no int"
    )
    n_filled = count("lowest")
    sum_of_minima = zeroifnull(F.sum("lowest")) / 2**32 + _N_REGISTERS - n_filled
    return (
        registers_df.unionByName(all_groupings_df, allowMissingColumns=True)
        .groupBy(lit(list(groupings))[col("grouping_no")].alias("key_name"))
        .agg(
            F.round(n_filled * _N_REGISTERS / sum_of_minima)
            .cast("bigint")
            .alias("n_keys")
        )
    )
