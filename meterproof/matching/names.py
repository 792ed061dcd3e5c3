"""Match plants to meters by the cosine similarity of their IDF-weighted names.

This is an exact similarity join with prefix filtering (Bayardo, Ma and Srikant, Scaling up all
pairs similarity search, 2007). With each name's words sorted rarest first, the cosine of two names
is bounded by the product of their suffix norms from the first shared word onwards. Names are
therefore joined only on their rarer words, and a common word such as "station" generates no
candidate pairs unless the names have nothing rarer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import RANK_DECIMALS
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

MIN_SIMILARITY = 0.5
ROUNDING_TOLERANCE = 1e-6


def match_names(
    plants: DataFrame, locations: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``plant_code, location_id, similarity`` for two tables of ``id, name``.

    Names are tokenized into lowercase runs of letters. Each word is weighted by its inverse
    document frequency: ln(names with at least one word / names containing this word).
    """
    combined = plants.selectExpr("true AS is_plant", "*").union(
        locations.selectExpr("false", "*")
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(r"\p{L}+"), 0))
    names = materialize(
        combined.withColumn("words", words).filter("size(words) > 0").drop("name")
    )
    postings = materialize(
        _explode_prefix_words(
            _build_idf_vectors(names), min_similarity - ROUNDING_TOLERANCE
        )
    )

    meter_postings = postings.filter("NOT is_plant").selectExpr(
        "word", "struct(*) AS meter"
    )
    plant_postings = postings.filter("is_plant").selectExpr(
        "word", "struct(*) AS plant"
    )
    weight_template = "{0}.units[int(array_position({0}.words, shared_word)) - 1]"
    dot_product_step = (
        f"sum + {weight_template.format('plant')} * {weight_template.format('meter')}"
    )
    return (
        skew_aware_join(meter_postings, plant_postings, "word")
        .filter(
            F.expr("plant.rest * meter.rest") >= min_similarity - ROUNDING_TOLERANCE
        )
        .withColumn("shared", F.array_intersect("plant.words", "meter.words"))
        .filter("get(shared, 0) = word")
        .selectExpr(
            "plant.id AS plant_code",
            "meter.id AS location_id",
            f"aggregate(shared, 0D, (sum, shared_word) -> {dot_product_step}) AS similarity",
        )
        .filter(F.round("similarity", RANK_DECIMALS) >= min_similarity)
    )


def _build_idf_vectors(names: DataFrame) -> DataFrame:
    """Return each name's ``words``, rarest first, with L2-normalized IDF weights in ``units``."""
    tokens = names.select("is_plant", "id", F.explode("words").alias("word"))
    doc_frequencies = materialize(tokens.groupBy("word").count())
    ranked = F.array_sort(F.collect_list(F.struct("count", "word"))).alias("ranked")
    return (
        skew_aware_join(tokens, doc_frequencies, "word")
        .groupBy("is_plant", "id")
        .agg(ranked)
        .selectExpr(
            "is_plant",
            "id",
            "ranked.word AS words",
            f"transform(ranked.count, n -> ln({names.count()} / n)) AS weights",
            "sqrt(aggregate(weights, 0D, (sum, weight) -> sum + weight * weight)) AS length",
        )
        .withColumn(
            "units", F.expr("transform(weights, weight -> try_divide(weight, length))")
        )
    )


def _explode_prefix_words(vectors: DataFrame, min_suffix_norm: float) -> DataFrame:
    """Return one row per word whose suffix norm (``rest``) is at least ``min_suffix_norm``."""
    suffix_norm = "sqrt(aggregate(slice(units, n + 1, size(units)), 0D, (sum, u) -> sum + u * u)) AS rest"
    words = vectors.selectExpr(
        "is_plant", "id", "words", "units", "posexplode(words) AS (n, word)"
    )
    return (
        words.selectExpr("*", suffix_norm)
        .filter(F.col("rest") >= min_suffix_norm)
        .drop("n")
    )
