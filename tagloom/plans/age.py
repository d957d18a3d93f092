"""Compute age scores per order line and per user, and predict each user's age band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    posexplode,
)

from tagloom.functions.columns import typed_literal, first_matching_label
from tagloom.functions.demographics import AGE_BANDS, UNKNOWN
from tagloom.functions.devices import primary_os_agg
from tagloom.functions.prices import price_band
from tagloom.functions.text import all_non_empty, parse_user_id, to_long
from tagloom.functions.times import TIME_SLOTS
from tagloom.operators.statistics import build_crosstab
from tagloom.periods import Lookback
from tagloom.plans.age_model import (
    BRAND,
    CATEGORY,
    DEVICE,
    DIMENSIONS,
    PRICE,
    PRODUCTION_WEIGHTS,
    SEARCH,
    SOCIAL,
    TIME,
    Dimension,
    Weights,
    expand_bands_sql,
)
from tagloom.plans.behavior import with_search_scores
from tagloom.plans.dimensions import with_intent
from tagloom.session import materialize

# Totals within this tolerance of the maximum count as ties, to allow for floating-point error.
TIE_TOLERANCE = 1e-9

_BAND_INDICES = range(len(AGE_BANDS))
_LINE_DIMENSIONS = (TIME, PRICE, BRAND, CATEGORY)


def _with_line_vectors(order_lines: DataFrame, weights: Weights) -> DataFrame:
    features = ("pay_time_slot", price_band("total_amount"), "tname", "b1_name")
    return order_lines.withColumns(
        {
            dimension.name: dimension.scores(feature, weights[dimension.name])
            for dimension, feature in zip(_LINE_DIMENSIONS, features, strict=True)
        }
    )


def score_order_lines(
    order_lines: DataFrame, weights: Weights = PRODUCTION_WEIGHTS
) -> DataFrame:
    """Add 24 score columns to enriched order lines: six each for time, price, brand and category."""
    score_exprs = [
        sql
        for dim in _LINE_DIMENSIONS
        for sql in expand_bands_sql(dim.name, dim.prefix)
    ]
    return _with_line_vectors(order_lines, weights).selectExpr(
        *order_lines.columns, *score_exprs
    )


def filter_known_users(
    rows: DataFrame, millis_col: str, lookback: Lookback
) -> DataFrame:
    """Keep the rows of known users within the lookback window, parsing ``uid`` as a long."""
    recent = rows.filter(lookback.holds(millis_col)).withColumn(
        "uid", parse_user_id("uid")
    )
    return recent.filter("uid IS NOT NULL")


def _mean_vector(vector_col: str, rows: str = "1") -> Column:
    """Aggregate non-null six-element arrays into their element-wise mean, weighted by ``rows``."""
    row_count_sql = f"sum(IF({vector_col} IS NULL, NULL, {rows}))"
    means_sql = ", ".join(
        f"sum({vector_col}[{i}] * {rows}) / {row_count_sql}" for i in _BAND_INDICES
    )
    return expr(f"array({means_sql}) AS {vector_col}")


def compute_device_scores(events: DataFrame, weight: float) -> DataFrame:
    """Return each user's event count, primary OS and device scores."""
    return (
        events.groupBy("uid")
        .agg(count("*").alias("events"), primary_os_agg("os").alias("judge_os"))
        .withColumn("scores", DEVICE.scores("judge_os", weight))
        .selectExpr(
            "uid", "events", "judge_os", *expand_bands_sql("scores", DEVICE.prefix)
        )
    )


def compute_search_scores(
    events: DataFrame, intents: DataFrame, weight: float
) -> DataFrame:
    """Return each searching user's distinct term count and the mean scores of matched terms."""
    terms = (
        events.filter("search_item IS NOT NULL").select("uid", "search_item").distinct()
    )
    return (
        with_intent(terms, intents)
        .groupBy("uid")
        # The list of matched terms is bounded by the size of the lookup table.
        .agg(expr("count(*) AS terms"), expr("collect_list(found) AS found"))
        .transform(with_search_scores, weight)
        .selectExpr(
            "uid",
            "terms",
            "bigint(size(found)) AS found_terms",
            *expand_bands_sql(SEARCH.name, SEARCH.prefix),
        )
    )


def _aggregate_mode_and_mean(
    order_lines: DataFrame,
    feature: str,
    dimension: Dimension,
    weight: float,
    mode_col: str,
    tiebreaker: Column,
) -> DataFrame:
    counts = order_lines.filter(all_non_empty(feature)).groupBy("uid", feature).count()
    return (
        counts.withColumns(
            {"scores": dimension.scores(feature, weight), "tie": tiebreaker}
        )
        .groupBy("uid")
        .agg(
            expr("sum(count) AS line_count"),
            expr(f"min_by({feature}, struct(-count, tie)) AS {mode_col}"),
            _mean_vector("scores", rows="count"),
        )
        .selectExpr(
            "uid", "line_count", mode_col, *expand_bands_sql("scores", dimension.prefix)
        )
    )


def compute_time_slot_scores(order_lines: DataFrame, weight: float) -> DataFrame:
    """Return each buyer's most frequent time slot (earliest on ties) and mean line scores."""
    slot_order = array_position(
        typed_literal(list(TIME_SLOTS), "array<string>"), col("pay_time_slot")
    )
    return _aggregate_mode_and_mean(
        order_lines, "pay_time_slot", TIME, weight, "top_slot", slot_order
    )


def compute_brand_scores(order_lines: DataFrame, weight: float) -> DataFrame:
    """Return each buyer's most frequent brand (ties broken by name) and mean line scores."""
    return _aggregate_mode_and_mean(
        order_lines, "tname", BRAND, weight, "top_brand", col("tname")
    )


def compute_category_scores(order_lines: DataFrame, weight: float) -> DataFrame:
    """Return each buyer's most frequent category (ties broken by name) and mean line scores."""
    return _aggregate_mode_and_mean(
        order_lines, "b1_name", CATEGORY, weight, "top_category", col("b1_name")
    )


def _aggregate_counts_and_mean(
    rows: DataFrame,
    feature: Column,
    dimension: Dimension,
    weight: float,
    count_col_template: str,
) -> DataFrame:
    count_cols = {
        value: count_col_template.format(value) for value in dimension.coefficients
    }
    return (
        rows.select("uid", feature.alias("feature"))
        .filter(col("feature").isin(*count_cols))
        .withColumn("scores", dimension.scores("feature", weight))
        .groupBy("uid")
        .agg(
            *(
                count_if(col("feature") == value).alias(name)
                for value, name in count_cols.items()
            ),
            _mean_vector("scores"),
        )
        .selectExpr(
            "uid", *count_cols.values(), *expand_bands_sql("scores", dimension.prefix)
        )
    )


def compute_price_scores(order_lines: DataFrame, weight: float) -> DataFrame:
    """Return each buyer's order line count per price band and mean line scores."""
    return _aggregate_counts_and_mean(
        order_lines, price_band("total_amount"), PRICE, weight, "{}_lines"
    )


def compute_social_scores(
    actions: DataFrame, weight: float, dimension: Dimension = SOCIAL
) -> DataFrame:
    """Return action counts and mean social scores for each user who reviewed or shared."""
    return _aggregate_counts_and_mean(actions, col("action"), dimension, weight, "{}s")


def compute_log_coefficients(raw_events: DataFrame, intents: DataFrame) -> DataFrame:
    """Return each user's unweighted device and search coefficients as six-element arrays.

    Duplicate events cannot change a user's OS or search term sets, so no deduplication is needed.
    """
    return (
        with_intent(raw_events, intents)
        .groupBy("uid")
        .agg(
            primary_os_agg("os").alias("judge_os"), expr("collect_set(found) AS found")
        )
        .transform(with_search_scores)
        .select("uid", DEVICE.scores("judge_os").alias(DEVICE.name), SEARCH.name)
    )


def compute_order_coefficients(order_lines: DataFrame) -> DataFrame:
    """Return each buyer's mean unweighted coefficients for time, price, brand and category."""
    return (
        _with_line_vectors(order_lines, dict.fromkeys(PRODUCTION_WEIGHTS, 1.0))
        .groupBy("uid")
        .agg(*(_mean_vector(dimension.name) for dimension in _LINE_DIMENSIONS))
    )


def compute_social_coefficients(actions: DataFrame) -> DataFrame:
    """Return the mean unweighted social coefficients of each user who reviewed or shared."""
    return (
        actions.withColumn(SOCIAL.name, SOCIAL.scores("action"))
        .filter(isnotnull(SOCIAL.name))
        .groupBy("uid")
        .agg(_mean_vector(SOCIAL.name))
    )


def with_predicted_band(
    coefficients: DataFrame, weights: Weights, output_col: str = "band"
) -> DataFrame:
    """Add the weighted ``total`` per band, the contributing ``dimensions`` count and the top band.

    A null or missing dimension contributes nothing. Ties go to the younger band.
    """
    unknown_dimensions = set(weights) - {
        dimension.name for dimension in (*DIMENSIONS, SOCIAL)
    }
    if unknown_dimensions:
        raise ValueError(
            f"weights name unknown dimensions: {', '.join(sorted(unknown_dimensions))}"
        )
    weight_literals = {
        name: f"{float(weights[name])}D"
        for name in coefficients.columns
        if name in weights
    }
    totals_sql = ", ".join(
        " + ".join(
            f"coalesce({name}[{i}], 0) * {weight}"
            for name, weight in weight_literals.items()
        )
        for i in _BAND_INDICES
    )
    indicator_exprs = (
        f"IF(array_max({name}) * {weight} > 0, 1, 0)"
        for name, weight in weight_literals.items()
    )
    is_best_sql = (
        f"each -> dimensions > 0 AND each >= array_max(total) - {TIE_TOLERANCE}"
    )
    best_index = expr(f"int(array_position(transform(total, {is_best_sql}), true)) - 1")
    best_band = get(typed_literal(AGE_BANDS, "array<string>"), best_index)
    return coefficients.withColumns(
        {
            "total": expr(f"array({totals_sql})"),
            "dimensions": expr(" + ".join(indicator_exprs)),
        }
    ).withColumn(output_col, best_band)


def inferred_bands(
    coefficients: DataFrame, weights: Weights = PRODUCTION_WEIGHTS
) -> DataFrame:
    """Return each user's six total scores and the age band inferred from their behaviour."""
    return with_predicted_band(coefficients, weights).selectExpr(
        "uid", "dimensions", *expand_bands_sql("total", "total"), "band"
    )


def with_age_tag(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``age_band`` and its ``basis``, preferring a valid birth year to the inferred band."""
    basis = first_matching_label(
        {"birthday": "age_group IS NOT NULL", "inferred": "band IS NOT NULL"},
        otherwise="none",
    )
    return (
        users.join(predictions.select("uid", "band"), "uid", "left")
        .withColumns({"age_band": coalesce("age_group", "band"), "basis": basis})
        .drop("band")
    )


def count_band_transitions(
    coefficients: DataFrame, current_weights: Weights, design_weights: Weights
) -> DataFrame:
    """Cross-tabulate users by their predicted band under two sets of weights."""
    predictions = with_predicted_band(
        with_predicted_band(coefficients, current_weights, "running_band"),
        design_weights,
        "design_band",
    )
    labels = predictions.select("running_band", "design_band").fillna(UNKNOWN)
    return build_crosstab(labels, "running_band", "design_band").selectExpr(
        "running_band", "design_band", "users", "share_of_running_band AS share"
    )


def select_known_adults(users: DataFrame) -> DataFrame:
    """Select ``uid`` and ``age_group`` for users whose birth year maps to one of the six bands."""
    return users.filter(col("age_group").isin(*AGE_BANDS)).select("uid", "age_group")


def build_band_confusion_matrix(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Cross-tabulate actual against inferred bands for users whose actual band is known."""
    labels = select_known_adults(users).join(predictions, "uid", "left")
    labels = labels.selectExpr("age_group AS actual", "band AS inferred").fillna(
        UNKNOWN
    )
    return build_crosstab(labels, "actual", "inferred")


def refit_coefficients(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate time slot, brand and category coefficients from buyers of known age.

    A band's rate is the Laplace-smoothed share of its buyers who have a feature value. Rates are
    normalized by the value's maximum rate, so its top band has a coefficient of 1.
    """
    stack_args = f"'{TIME.name}', pay_time_slot, '{BRAND.name}', tname, '{CATEGORY.name}', b1_name"
    user_features = (
        order_lines.withColumn("uid", to_long("uid"))
        .selectExpr("uid", f"stack(3, {stack_args}) AS (dimension, value)")
        .filter(all_non_empty("value"))
        # A null feature stands for "any value", which counts each band's buyers in the same pass.
        .selectExpr("uid", "dimension", "explode(array(value, NULL)) AS feature")
        .distinct()
    )
    band_counts_sql = ", ".join(f"count_if(age_group = '{band}')" for band in AGE_BANDS)
    counts = materialize(
        user_features.join(select_known_adults(users), "uid")
        .groupBy("dimension", "feature")
        .agg(expr(f"array({band_counts_sql}) AS users"))
    )
    buyer_totals = counts.filter("feature IS NULL").selectExpr(
        "dimension", "users AS buyers"
    )
    return (
        counts.filter("feature IS NOT NULL")
        .join(buyer_totals, "dimension")
        .withColumn(
            "rates", expr("zip_with(users, buyers, (u, b) -> (u + 1) / (b + 2))")
        )
        .select(
            "*",
            posexplode(typed_literal(AGE_BANDS, "array<string>")).alias("i", "band"),
        )
        .selectExpr(
            "dimension",
            "feature",
            "band",
            "users[i] AS users",
            "rates[i] / array_max(rates) AS coefficient",
        )
    )
