"""Persisted train and test feature tables: the interface between the feature and training stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotcast.features.model import FeatureModel
from slotcast.functions.numeric import finite
from slotcast.operators.projection import fusion_barrier_sql, prevent_projection_fusion
from slotcast.session import concurrently
from slotcast.sources.outputs import SUBMISSION_HEADER
from slotcast.sources.storage import (
    ChunkedTable,
    drafting,
    exists,
    materialize,
    read_json,
    write_json,
)
from slotcast.sources.tables import split_train_test, union_tagged

NON_FEATURE_COLUMNS = ("is_train", "row_id", "demand")
FILE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class FeatureTables:
    """Train rows (``row_id``, ``demand``, features) and test rows (``row_id``, features).

    ``features`` holds the feature column names, and ``titles`` their original names in the source.
    """

    train: DataFrame
    test: DataFrame
    features: tuple[str, ...]
    titles: tuple[str, ...]

    @classmethod
    def build(
        cls,
        readings: DataFrame,
        path: str,
        *,
        model: FeatureModel | None = None,
        file_format: str = "parquet",
        source: str | None = None,
    ) -> FeatureTables:
        """Compute features for readings tagged with ``is_train`` and write both tables, overwriting existing ones.

        A failed run leaves the existing tables intact. The manifest records the feature order, any weather
        flags learned from the data, and ``source``, the input identifier returned by ``read_manifest_source``.
        """
        spark = readings.sparkSession
        model = model or FeatureModel.fit(readings)

        def write_split(split_df: DataFrame, split_path: str) -> None:
            keep = [name for name in NON_FEATURE_COLUMNS if name in split_df.columns]
            table = model.transform(model.spread(split_df), keep).select(
                *keep, *coerce_numeric(model.features)
            )
            table.write.format(file_format).option("header", True).save(split_path)

        with drafting(spark, path) as staging_dir:
            splits = zip(split_train_test(readings), ("train", "test"), strict=True)
            concurrently(
                spark,
                [
                    partial(write_split, split_df, f"{staging_dir}/{name}_features")
                    for split_df, name in splits
                ],
            )
            manifest = {
                "format": file_format,
                "source": source,
                "features": model.features,
            }
            write_json(
                spark,
                f"{staging_dir}/manifest.json",
                {**manifest, "weather_flags": model.weather_flags},
            )
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FeatureTables:
        """Read both tables. Features are inferred from the train schema; test columns are matched by name."""
        for split in ("train", "test"):
            if not exists(spark, f"{path}/{split}_features"):
                raise FileNotFoundError(
                    f"The {split} feature table {path}/{split}_features is missing; build the features first."
                )
        manifest = _read_manifest(spark, path)
        if not manifest:
            raise FileNotFoundError(
                f"The feature tables in {path} were not completely written; build them again."
            )

        reader = spark.read.format(manifest["format"]).option("header", True)
        train = reader.load(f"{path}/train_features")
        test = reader.load(f"{path}/test_features")
        features = tuple(
            name for name in train.columns if name not in NON_FEATURE_COLUMNS
        )
        missing_cols = [name for name in features if name not in test.columns]
        if missing_cols:
            raise ValueError(
                f"The test feature table in {path} lacks: {', '.join(missing_cols)}"
            )

        return cls._typed(train, test, features, features)

    @classmethod
    def read_csv(
        cls, spark: SparkSession, train_path: str, test_path: str
    ) -> FeatureTables:
        """Read external feature files. Each path is a CSV file or a directory of part files with the same header.

        Every train column except ``Index`` and ``demand`` is a feature, regardless of its name. Test columns are
        matched by name, and extra ones are ignored.
        """
        train = _CsvFile.open(spark, train_path, "train")
        test = _CsvFile.open(spark, test_path, "test")
        index_col, demand_col = SUBMISSION_HEADER
        source_names = tuple(
            name for name in train.header if name not in SUBMISSION_HEADER
        )
        if not source_names:
            raise ValueError(f"The {train.description} has no feature column.")
        features = tuple(f"feature_{i}" for i in range(len(source_names)))
        train_df = train.select(index_col, demand_col, *source_names).toDF(
            "row_id", "demand", *features
        )
        return cls._typed(
            train_df,
            test.select(index_col, *source_names).toDF("row_id", *features),
            features,
            source_names,
        )

    @classmethod
    def _typed(
        cls, train: DataFrame, test: DataFrame, features: tuple, source_names: tuple
    ) -> FeatureTables:
        row_id = col("row_id").cast("bigint")
        feature_cols = coerce_numeric(features)
        demand = finite(col("demand").try_cast("double")).alias("demand")
        return cls(
            train.select(row_id, demand, *feature_cols),
            test.select(row_id, *feature_cols),
            features,
            source_names,
        )

    def tagged(self) -> DataFrame:
        """Return the union of both tables, with ``is_train`` as the first column."""
        return union_tagged(self.train, self.test)


@dataclass(frozen=True)
class _CsvFile:
    """CSV data as positional string columns, since Spark renames headers that are empty or differ only in case."""

    rows: DataFrame
    header: list[str]
    description: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, split: str) -> _CsvFile:
        description = f"{split} file {path}"
        if not exists(spark, path):
            raise FileNotFoundError(f"The {description} does not exist.")
        header = [name or "" for name in spark.read.csv(path, escape='"').first() or ()]
        df = spark.read.csv(path, header=True, escape='"')
        return cls(
            df.toDF(*(f"column_{i}" for i in range(len(df.columns)))),
            header,
            description,
        )

    def select(self, *names: str) -> DataFrame:
        for name in names:
            if (count := self.header.count(name)) != 1:
                raise ValueError(
                    f"The {self.description} needs one column {name!r}, but has {count}."
                )
        return self.rows.select(
            *(f"column_{self.header.index(name)}" for name in names)
        )


def feature_table(model: FeatureModel, readings: DataFrame) -> DataFrame:
    """Transform tagged readings into ``is_train``, ``row_id``, ``demand`` and the model's features."""
    return model.transform(model.spread(readings), NON_FEATURE_COLUMNS)


def read_manifest_source(spark: SparkSession, path: str) -> str | None:
    """Return the manifest's ``source``, or None if the tables in ``path`` are missing or incomplete."""
    tables_exist = all(
        exists(spark, f"{path}/{split}_features") for split in ("train", "test")
    )
    return _read_manifest(spark, path).get("source") if tables_exist else None


def coerce_numeric(features: Sequence[str]) -> list[Column]:
    """Cast the features to double. Non-numeric values become null."""
    return [F.expr(f"try_cast(`{name}` AS double) AS `{name}`") for name in features]


def pack_features(
    table: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
    precision: str = "double",
) -> DataFrame:
    """Select the ``keep`` columns and pack ``features`` into an array, replacing null, NaN and infinity with 0."""
    cast_exprs = [f"{precision}(`{name}`)" for name in features]
    first, *rest = (
        f"if(abs({expr}) < {precision}('inf'), {expr}, {precision}(0))"
        for expr in cast_exprs
    )
    return table.selectExpr(
        *keep, f"array({', '.join([fusion_barrier_sql(first), *rest])}) AS features"
    )


def store_packed(
    table: DataFrame | ChunkedTable,
    features: Sequence[str],
    keep: Sequence[str],
    precision: str = "double",
    store: Callable[[DataFrame | ChunkedTable], DataFrame] = materialize,
) -> DataFrame:
    """Like ``pack_features``, but materialize the rows so they can be read more than once.

    Features are stored one per column and packed on read: most have low cardinality, which Parquet
    encodes efficiently in separate columns but not inside an array.
    """
    aliases = [f"_feature_{i}" for i in range(len(features))]
    cast_exprs = [
        f"{precision}(`{feature}`) AS {alias}"
        for feature, alias in zip(features, aliases, strict=True)
    ]
    stored_df = store(
        table.transform(
            lambda df: prevent_projection_fusion(df.selectExpr(*keep, *cast_exprs))
        )
    )
    return pack_features(stored_df, aliases, keep, precision)


def _read_manifest(spark: SparkSession, path: str) -> dict:
    """Read the manifest, which is committed last. Return an empty dict if it is missing."""
    return (
        read_json(spark, f"{path}/manifest.json")
        if exists(spark, f"{path}/manifest.json")
        else {}
    )
