"""MLlib preprocessing stages that build the feature vector for the random forest.

Missing numeric values are imputed with the median. Categories are indexed by frequency, with one
extra index for null and unseen values, and low-cardinality features are one-hot encoded. All slots
are scaled to unit variance. Only the small one-hot vocabularies are stored in a pipeline stage;
high-cardinality vocabularies stay in a lookup table.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, struct, when

from latecast.ml.category_index import INDEX_TABLE, CategoryIndex
from latecast.operators.encoding import ONE_HOT_LIMIT, category_index
from latecast.operators.frames import unpivot_columns
from latecast.operators.statistics import approximate_medians, find_tied_medians
from latecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from latecast.session import cached, checkpointed, run_concurrently

# MLlib names one-hot slots after their values and rejects empty names, so values are prefixed.
_VALUE_PREFIX = "="
# Preprocessed columns are named <feature>__<slot kind>.
_SEPARATOR = "__"

# Columns passed through with the feature vectors, if present in the input.
_TRAINING_COLUMNS = ("label", "weight", "fold")
# Declaring both classes avoids a label scan and keeps the model binary on single-class data.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FeatureSet:
    """The input columns of a model."""

    categoricals: tuple[str, ...] = CATEGORICAL_FEATURES
    numerics: tuple[str, ...] = NUMERIC_FEATURES
    one_hot_limit: int = ONE_HOT_LIMIT

    @property
    def columns(self) -> tuple[str, ...]:
        return self.categoricals + self.numerics


class Slot(NamedTuple):
    """Metadata for one feature vector position. Only one-hot slots have a ``category_value``."""

    feature: str
    kind: str
    category_value: str | None


class _CategoryIndexes(NamedTuple):
    """Ordered vocabularies for one-hot features and the lookup for index-encoded features."""

    one_hot: Mapping[str, Sequence[str]]
    index: CategoryIndex | None


def _column_name(feature: str, kind: str) -> str:
    return f"{feature}{_SEPARATOR}{kind}"


def _column_names(features: Iterable[str], kind: str) -> list[str]:
    return [_column_name(feature, kind) for feature in features]


def _finite_or_null_sql(column: str) -> str:
    return f"if(abs(double({column})) < double('inf'), double({column}), NULL)"


def _compute_medians(lines: DataFrame, features: FeatureSet) -> dict[str, float]:
    """Return each numeric feature's median in slot order, or 0 if it has no finite values."""
    if not features.numerics:
        return {}
    finite_df = lines.selectExpr(
        *(f"{_finite_or_null_sql(column)} AS {column}" for column in features.numerics)
    )
    medians = find_tied_medians(finite_df, features.numerics)
    if remaining_features := [
        feature for feature in features.numerics if feature not in medians
    ]:
        medians |= dict(
            approximate_medians(finite_df, remaining_features)
            .select("feature", "median")
            .collect()
        )
    return {feature: medians[feature] or 0.0 for feature in features.numerics}


def _category_text_exprs(features: Iterable[str]) -> list[str]:
    return [
        f"'{_VALUE_PREFIX}' || string({name}) AS {_column_name(name, 'text')}"
        for name in features
    ]


def count_categories(lines: DataFrame, features: FeatureSet) -> DataFrame | None:
    """Count order lines by feature, category value and fold (if present) in a single pass."""
    if not features.categoricals:
        return None
    fold_columns = ["fold"] if "fold" in lines.columns else []
    long_df = unpivot_columns(
        lines,
        features.categoricals,
        "feature",
        "category_value",
        "string",
        fold_columns,
    )
    return checkpointed(long_df.groupBy(*long_df.columns).count())


def _fit_category_indexes(counts: DataFrame, features: FeatureSet) -> _CategoryIndexes:
    """Index the categorical features and choose their encoding, skipping all-null features."""
    totals = counts.groupBy("feature", "category_value").agg(
        F.sum("count").alias("n_lines")
    )
    index_df = checkpointed(category_index(totals))
    is_top_value = isnotnull("category_value") & (
        col("value_index") < features.one_hot_limit
    )
    summaries = index_df.groupBy("feature").agg(
        count("category_value").alias("n_values"),
        (count("*") <= features.one_hot_limit).alias("is_one_hot"),
        collect_list(when(is_top_value, struct("value_index", "category_value"))).alias(
            "leading"
        ),
    )
    rows_by_feature = {row.feature: row for row in summaries.collect() if row.n_values}
    ordered_rows = [
        rows_by_feature[feature]
        for feature in features.categoricals
        if feature in rows_by_feature
    ]
    one_hot = {
        row.feature: [_VALUE_PREFIX + value for _, value in sorted(row.leading)]
        for row in ordered_rows
        if row.is_one_hot
    }
    cardinalities = {
        row.feature: row.n_values for row in ordered_rows if not row.is_one_hot
    }
    lookup_df = (
        index_df.filter(col("feature").isin(*cardinalities))
        .dropna()
        .select(*INDEX_TABLE)
    )
    return _CategoryIndexes(
        one_hot, CategoryIndex(lookup_df, cardinalities) if cardinalities else None
    )


def _build_indexer(
    spark: SparkSession, vocabularies: Mapping[str, Sequence[str]]
) -> StringIndexerModel:
    """Build a single ``StringIndexerModel`` for all the given vocabularies.

    Avoids ``from_arrays_of_labels``, which would pad shorter label lists with nulls.
    """
    gateway = spark.sparkContext._gateway
    string_class = gateway.jvm.java.lang.String
    labels = gateway.new_array(string_class, len(vocabularies), 0)
    for i, values in enumerate(vocabularies.values()):
        labels[i] = StringIndexerModel._new_java_array(list(values), string_class)
    model = StringIndexerModel(
        gateway.jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    model.setInputCols(_column_names(vocabularies, "text"))
    model.setOutputCols(_column_names(vocabularies, "index"))
    return model.setHandleInvalid("keep")


def _build_cleaning_stage(
    medians: Mapping[str, float], categoricals: Iterable[str]
) -> SQLTransformer:
    """Build a stage that median-imputes null, NaN and infinity and casts categories to strings."""
    impute_exprs = [
        f"coalesce({_finite_or_null_sql(name)}, {median!r}D) AS {_column_name(name, 'numeric')}"
        for name, median in medians.items()
    ]
    select_list = ", ".join(["*", *impute_exprs, *_category_text_exprs(categoricals)])
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")


def _fit_encoding(
    lines: DataFrame, features: FeatureSet, counts: DataFrame | None
) -> tuple[PipelineModel, bool]:
    """Fit the stages that produce ``unscaled``; return the model and whether it causes a shuffle."""

    def fit_indexes() -> _CategoryIndexes:
        if not features.categoricals:
            return _CategoryIndexes({}, None)
        return _fit_category_indexes(
            count_categories(lines, features) if counts is None else counts, features
        )

    medians, (one_hot, index) = run_concurrently(
        lines.sparkSession, [lambda: _compute_medians(lines, features), fit_indexes]
    )
    stages = [*([index] if index else []), _build_cleaning_stage(medians, one_hot)]
    one_hot_columns = _column_names(one_hot, "one_hot")
    index_columns = _column_names(one_hot, "index")
    if one_hot:
        stages.append(_build_indexer(lines.sparkSession, one_hot))
        # dropLast removes only the extra index, so null and unseen values encode as all zeros.
        stages.append(
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
            )
        )
    inputs = (
        one_hot_columns
        + _column_names(index.sizes if index else (), "index")
        + _column_names(medians, "numeric")
    )
    stages.append(VectorAssembler(inputCols=inputs, outputCol="unscaled"))
    return Pipeline(stages=stages).fit(lines), index is not None and index.shuffles


@contextmanager
def prepared(
    lines: DataFrame,
    features: FeatureSet,
    learn_from: Column | str = "true",
    counts: DataFrame | None = None,
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Fit the preprocessing pipeline and yield it with the ``features`` vectors of all rows.

    The unscaled vectors stay cached until the context exits. Medians, indexes and scales are
    fitted only on rows matching ``learn_from``, which must be a predicate on the fold if ``counts``
    (from ``count_categories``) is provided. Scaling also drops the slot metadata, so the random
    forest treats category indexes as continuous features regardless of cardinality.
    """
    train_counts = None if counts is None else counts.filter(learn_from)
    encoding_model, causes_shuffle = _fit_encoding(
        lines.filter(learn_from), features, train_counts
    )
    encoded_df = encoding_model.transform(lines)
    if causes_shuffle:
        # Bagging samples by partition and row position, so restore the partitioning and sort order.
        repartitioned_df = encoded_df.repartition(
            lines.rdd.getNumPartitions(), "order_item_id"
        )
        encoded_df = repartitioned_df.sortWithinPartitions("order_item_id")
    passthrough_columns = [
        column for column in _TRAINING_COLUMNS if column in lines.columns
    ]
    # Cache on disk to avoid evicting the binned rows, which the forest reads at every tree level.
    with cached(
        encoded_df.select("unscaled", *passthrough_columns), StorageLevel.DISK_ONLY
    ) as unscaled_df:
        scaler = StandardScaler(
            inputCol="unscaled", outputCol="features", withMean=False
        )
        scaler_model = scaler.fit(unscaled_df.filter(learn_from))
        scaled_df = (
            scaler_model.transform(unscaled_df)
            .drop("unscaled")
            .withMetadata("label", _TWO_CLASSES)
        )
        yield PipelineModel([*encoding_model.stages, scaler_model]), scaled_df


def vector_slots(model: PipelineModel) -> list[Slot]:
    """Extract the metadata of each feature vector slot, in order, from a fitted model's stages."""
    labels: dict[str, list[str]] = {}
    slots = []
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            labels |= zip(stage.getOutputCols(), stage.labelsArray, strict=True)
        elif isinstance(stage, VectorAssembler):
            for column in stage.getInputCols():
                feature, kind = column.rsplit(_SEPARATOR, 1)
                if kind == "one_hot":
                    values = labels[_column_name(feature, "index")]
                    slots += [
                        Slot(feature, kind, v.removeprefix(_VALUE_PREFIX))
                        for v in values
                    ]
                else:
                    slots.append(Slot(feature, kind, None))
    return slots
