"""A trained parser for addresses whose fields come in any order, with or without commas.

Well-formed addresses are labelled automatically, and their fields are shuffled so that the model
cannot rely on position. Manually annotated addresses add real-world variation: abbreviations,
care-of names, PO boxes and floors. Naive Bayes predicts each token's field from the token, its
suffix and its neighbours. These features are hashed into a configurable number of buckets
(`slots`), so the model is a single aggregate of bounded size and inference needs no shuffle. Use
more buckets for data with more distinct roads.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from bankfolio.functions.addresses import (
    TOKEN_POSITIONS,
    comma_tokens,
    extract_first_number,
    is_unit,
    is_well_formed,
    lenient_tokens,
)
from bankfolio.functions.text import null_if_empty
from bankfolio.operators.skew import repartition_small_input
from bankfolio.sources.files import read_parquet, write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse

# A token's label is the index of its field; flats, postcodes and notes share the next free index.
_OTHER_LABEL = len(TOKEN_POSITIONS)
NUM_HASH_BUCKETS = 2**18
_SMOOTHING = 0.01
_WORD_CHAR = r"[^\s,;/]"
# A standalone dash is a field separator, not a token.
_WORD = rf"(?<!{_WORD_CHAR})-*+{_WORD_CHAR}++"


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _normalized_tokens(text: Column) -> Column:
    """Return the model's input tokens: upper-cased, with numbers (even "12A") replaced by "9".

    Numbers with four or more digits are usually postcodes and are replaced by "%" instead.
    """
    masked_text = regexp_replace(
        upper(text), rf"[A-Z]{{0,2}}[0-9]{{4}}{_WORD_CHAR}*", "%"
    )
    return _words(regexp_replace(masked_text, rf"[0-9]{_WORD_CHAR}*", "9"))


def _hash_token_features(token: Column, index: Column, num_buckets: int) -> Column:
    """Return the hash buckets for the features of the token at `index` in the `forms` column."""
    prev_token = get("forms", index - 1)
    next_token = get("forms", index + 1)
    suffix = right(token, lit(3))
    second_prev_token = get("forms", index - 2)
    features = [
        [token],
        [suffix],
        [prev_token, token],
        [prev_token],
        [second_prev_token],
    ]
    # The next token gets the most weight: only it distinguishes a city from a road named after it.
    features += [
        [next_token],
        [right(next_token, lit(3))],
        [token, next_token],
        [suffix, next_token],
    ]
    hashes = [
        F.hash(lit(feature_id), *parts) for feature_id, parts in enumerate(features)
    ]
    return array(*[pmod(hashed, lit(num_buckets)) for hashed in hashes])


def _shuffled_examples(addresses: DataFrame) -> DataFrame:
    """Build `forms` and `labels` from well-formed addresses, with their fields in random order."""
    address = col("address")

    def to_field_struct(token: Column, position: Column) -> Column:
        return struct(
            xxhash64("addressId", address, position).alias("order"),
            _normalized_tokens(token).alias("forms"),
            least(position, lit(_OTHER_LABEL)).alias("label"),
        )

    tokens = concat(lenient_tokens(address), F.filter(comma_tokens(address), is_unit))
    labels = transform(
        "fields", lambda field: array_repeat(field.label, size(field.forms))
    )
    return (
        addresses.filter(is_well_formed(address))
        .select(sort_array(transform(tokens, to_field_struct)).alias("fields"))
        .select(flatten("fields.forms").alias("forms"), flatten(labels).alias("labels"))
    )


def _label_field_tokens(df: DataFrame, field: str) -> DataFrame:
    """Label the first span of `words` that matches `field` and starts at an unlabelled token."""

    def is_span_start(label: Column, index: Column) -> Column:
        if field == "number":
            matches_field = extract_first_number(get("words", index)) == col(field)
        else:
            matches_field = F.slice("words", index + 1, size("wanted")) == col("wanted")
        return (label == _OTHER_LABEL) & matches_field

    def update_label(label: Column, index: Column) -> Column:
        in_span = (index + 1).between(col("first"), col("first") + size("wanted") - 1)
        return when(in_span & (col("first") > 0), TOKEN_POSITIONS[field]).otherwise(
            label
        )

    return (
        df.withColumn("wanted", _words(col(field).cast("string")))
        .withColumn("first", array_position(transform("labels", is_span_start), True))
        .withColumn("labels", transform("labels", update_label))
    )


def _annotated_examples(annotations: DataFrame) -> DataFrame:
    """Build `forms` and `labels` from free-text addresses with manually annotated fields."""
    df = annotations.withColumn("words", _words(col("address")))
    df = df.withColumn("labels", array_repeat(lit(_OTHER_LABEL), size("words")))
    # Label the road first, since it may be named after the city.
    for field in ("road", "country", "city", "number"):
        df = _label_field_tokens(df, field)
    return df.select(_normalized_tokens(col("address")).alias("forms"), "labels")


def fit_address_parser(
    addresses: DataFrame, slots: int = NUM_HASH_BUCKETS, marked: DataFrame | None = None
) -> DataFrame:
    """Count features per hash bucket (`slot`) and `label` over the well-formed `addresses`.

    `marked` optionally adds addresses annotated with `number`, `road`, `city` and `country`.
    """
    examples = _shuffled_examples(addresses)
    if marked is not None:
        examples = examples.union(
            _annotated_examples(marked.filter(col("address").rlike(_WORD)))
        )
    return (
        examples.select("*", posexplode_outer("forms").alias("place", "form"))
        .withColumn(
            "slot", explode(_hash_token_features(col("form"), col("place"), slots))
        )
        .groupBy("slot", get("labels", "place").alias("label"))
        .count()
        .withColumn("slots", lit(slots))
    )


def _compute_log_probabilities(
    model: DataFrame, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods per bucket and label (20 bytes per bucket), and label log priors."""
    table = model.toArrow()
    counts = np.full((num_buckets, _OTHER_LABEL + 1), _SMOOTHING)
    counts[table["slot"].to_numpy(), table["label"].to_numpy()] += table[
        "count"
    ].to_numpy()
    totals = counts.sum(axis=0)
    log_likelihoods = np.log(counts / totals)
    # Zero out unseen features, which smoothing would otherwise bias towards the rarest label.
    log_likelihoods[counts.max(axis=1) < 1] = 0
    return log_likelihoods.astype(np.float32), np.log(totals)


def with_learned_fields(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Parse `address` with the model, adding `number`, `road`, `city` and `country`."""
    num_buckets = model.agg(F.max("slots")).first()[0] or 1
    weights = addresses.sparkSession.sparkContext.broadcast(
        _compute_log_probabilities(model, num_buckets)
    )

    @arrow_udf("array<bigint>")
    def predict_labels(batch: pa.Array) -> pa.Array:
        log_likelihoods, log_prior = weights.value
        tokens = batch.flatten()
        buckets = (
            tokens.flatten().to_numpy().reshape(len(tokens), -1 if len(tokens) else 0)
        )
        labels = (log_likelihoods[buckets].sum(axis=1) + log_prior).argmax(axis=1)
        offsets = batch.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], labels)

    def extract_field(label: int) -> Column:
        words = F.filter("words", lambda _, index: get("labels", index) == label)
        return null_if_empty(array_join(words, " "))

    fields = {name: extract_field(label) for name, label in TOKEN_POSITIONS.items()}
    fields["number"] = extract_first_number(fields["number"])
    text = col("address")
    features = transform(
        "forms", lambda token, index: _hash_token_features(token, index, num_buckets)
    )
    return (
        addresses.withColumns(
            {"words": _words(text), "forms": _normalized_tokens(text)}
        )
        .withColumn("labels", predict_labels(features))
        .withColumns(fields)
        .select(*addresses.columns, *fields)
    )


def learn_address_parser(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refit: bool = True,
    slots: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Parse every address with a model that needs neither commas nor a fixed field order.

    If `address_labels` exists, its rows are also used for training, excluding the holdout set.
    """
    warehouse = Warehouse(spark, data_dir)
    addresses = repartition_small_input(warehouse.addresses)
    path = store_path(spark, store_dir, "address_parser_model")
    if refit:
        annotations = (
            warehouse.address_labels.filter("NOT heldOut")
            if warehouse.has("address_labels")
            else None
        )
        write_parquet(fit_address_parser(addresses, slots, annotations), path)
    schema = StructType.fromDDL("slot int, label int, count bigint, slots int")
    return with_learned_fields(addresses, read_parquet(spark, path, schema))
