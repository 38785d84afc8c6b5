"""Cluster film texts into topics using spherical k-means on IDF-weighted term sets.

Centroids are stored as a table with one row per term, and both k-means steps are joins against it. The vocabulary
is therefore never truncated, and only one norm and one label per topic are collected to the driver.

Each text is stored as a single row. Centroid components of the most frequent terms, which make up most of every
text, are broadcast, so an iteration shuffles one row per occurrence only for rare terms.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.functions.relevance import idf
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.sources.store import store
from reelfold.workspace import materialize

NUM_TOPICS = 40
NUM_LABEL_TERMS = 4

# Maximum number of centroid components (terms times topics) to broadcast. Does not affect the result.
BROADCAST_COMPONENTS = 4_000_000

NO_TOPIC, NO_LABEL = -1, "other"


class _TermVectors(NamedTuple):
    """Sparse text vectors: ``rows`` of a packed ``id``, common-term ``codes``, ``rare`` terms and L2 norm (``length``).

    ``common`` maps each ``code`` to its ``term`` and ``weight``; rare terms store their weights inline.
    """

    rows: DataFrame
    common: DataFrame


def assign_topics(
    texts: DataFrame, model_dir: str, topics: int = NUM_TOPICS, iterations: int = 8
) -> DataFrame:
    """Assign a ``topic`` and its ``label`` to each row of ``texts`` (id, distinct terms, learn_from).

    Centroids are seeded from up to ``topics`` distinct texts among the rows marked ``learn_from``, and the model is
    saved under ``model_dir``. A label lists the topic's most distinctive terms. A text gets ``NO_TOPIC`` only if
    none of its terms were seen in training.
    """
    training_df = texts.filter("learn_from AND size(terms) > 0").selectExpr(
        "*", "xxhash64(sort_array(terms)) AS lot"
    )
    doc_terms = training_df.selectExpr("id", "explode(terms) AS term")
    doc_freqs = (
        doc_terms.groupBy("term")
        .agg(F.expr("count(*) AS doc_freq"))
        .withColumn("units", F.lit(training_df.count()))
    )
    idf_weights = materialize(
        doc_freqs.select("term", idf("units", "doc_freq").alias("weight"))
    )
    most_frequent = idf_weights.orderBy("weight", "term").limit(
        BROADCAST_COMPONENTS // max(topics, NUM_TOPICS)
    )
    common_terms = materialize(
        most_frequent.coalesce(1).selectExpr(
            "*", "int(monotonically_increasing_id()) AS code"
        )
    )
    vectors = _vectorize_texts(training_df, idf_weights, common_terms)

    seeds = (
        training_df.groupBy("lot")
        .agg(F.expr("min(id) AS id"))
        .orderBy("lot")
        .take(topics)
    )
    if not seeds:
        return texts.select(
            "id", F.lit(NO_TOPIC).alias("topic"), F.lit(NO_LABEL).alias("label")
        )
    seed_index = F.array_position(F.lit([seed.id for seed in seeds]), F.col("id")) - 1
    assignments = pack_ids(
        training_df.select("id", seed_index.alias("topic")).filter("topic >= 0"), "id"
    )
    for _ in range(iterations):
        assignments = _assign_nearest_centroid(
            vectors, _compute_centroids(vectors, assignments, len(seeds)), len(seeds)
        )
    # Assign any remaining texts to a topic by hash, so that their terms are included in the model.
    assignments = pack_ids(training_df, "id").join(assignments, "id", "left")
    assignments = assignments.selectExpr(
        "id", f"ifnull(topic, pmod(lot, {len(seeds)})) AS topic"
    )
    model = store(_compute_centroids(vectors, assignments, len(seeds)), model_dir)

    inference_vectors = _vectorize_texts(
        texts.filter("learn_from IS NOT TRUE"), idf_weights, common_terms
    )
    unscaled_vectors = vectors._replace(
        rows=vectors.rows.union(inference_vectors.rows).withColumn("length", F.lit(1.0))
    )
    predictions = unpack_ids(
        _assign_nearest_centroid(unscaled_vectors, model, len(seeds)), "id"
    )
    labelled = predictions.join(F.broadcast(_build_topic_labels(model)), "topic")
    return (
        texts.select("id")
        .join(labelled, "id", "left")
        .fillna({"topic": NO_TOPIC, "label": NO_LABEL})
    )


def _topic_array_sql(template: str, topics: int) -> str:
    return (
        f"array({', '.join(template.format(topic=topic) for topic in range(topics))})"
    )


def _repartition_by_text(rows: DataFrame) -> DataFrame:
    """Repartition by text ``id``, so that terms can be exploded and re-aggregated without another shuffle."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )


def _vectorize_texts(
    texts: DataFrame, idf_weights: DataFrame, common_terms: DataFrame
) -> _TermVectors:
    texts = pack_ids(texts.select("id", "terms"), "id")
    code_lookup = F.broadcast(common_terms)
    term = F.explode("terms").alias("term")
    squared_norm = F.expr("sum(weight * weight)")
    common = (
        _repartition_by_text(texts)
        .select("id", term)
        .join(code_lookup, "term")
        .groupBy("id")
    )
    rare = skew_join(
        texts.select("id", term).join(code_lookup, "term", "left_anti"),
        idf_weights,
        "term",
    ).groupBy("id")
    common = common.agg(
        F.expr("sort_array(collect_list(code)) AS codes"),
        squared_norm.alias("common_square"),
    )
    rare = rare.agg(
        F.expr("collect_list(struct(term, weight)) AS rare"),
        squared_norm.alias("rare_square"),
    )
    rows = common.join(rare, "id", "full").selectExpr(
        "id",
        "ifnull(codes, array()) AS codes",
        "ifnull(rare, array()) AS rare",
        "sqrt(ifnull(common_square, 0) + ifnull(rare_square, 0)) AS length",
    )
    return _TermVectors(materialize(rows), common_terms)


def _compute_centroids(
    vectors: _TermVectors, assignments: DataFrame, topics: int
) -> DataFrame:
    """Return ``term, centroids, weight, code``, with the term's component in each topic's L2-normalised centroid."""
    # Left-pad the rare terms with one null per code, so each zipped pair holds either a code or a rare term.
    explode_terms_sql = "inline(arrays_zip(codes, concat(array_repeat(NULL, size(codes)), rare))) AS (code, own)"
    topic_terms = vectors.rows.join(assignments, "id").selectExpr(
        "topic", "length", explode_terms_sql
    )
    # A term's weight is the same in all texts, so apply it once, after aggregation.
    topic_sums = F.expr(
        _topic_array_sql("sum(if(topic = {topic}, 1 / length, 0))", topics)
    ).alias("sums")
    aggregated = (
        topic_terms.groupBy("code", "own.term", "own.weight")
        .agg(topic_sums)
        .toDF("code", "rare_term", "rare_weight", "sums")
    )
    aggregated = aggregated.join(F.broadcast(vectors.common), "code", "left")
    term_sums = materialize(
        aggregated.selectExpr(
            "ifnull(term, rare_term) AS term",
            "sums",
            "ifnull(weight, rare_weight) AS weight",
            "code",
        )
    )
    [norms] = term_sums.selectExpr(
        _topic_array_sql("sqrt(sum(pow(weight * sums[{topic}], 2)))", topics)
    ).first()
    components_sql = ", ".join(
        f"weight * sums[{topic}] / {norm or 1}D" for topic, norm in enumerate(norms)
    )
    return term_sums.selectExpr(
        "term", f"array({components_sql}) AS centroids", "weight", "code"
    )


def _assign_nearest_centroid(
    vectors: _TermVectors, centroids: DataFrame, topics: int
) -> DataFrame:
    """Return ``id, topic`` by highest cosine similarity, omitting texts that share no term with any topic."""
    common = _repartition_by_text(vectors.rows.drop("rare")).selectExpr(
        "id", "length", "explode(codes) AS code"
    )
    common = common.join(F.broadcast(centroids.filter("code IS NOT NULL")), "code")
    rare = vectors.rows.selectExpr("id", "length", "explode(rare.term) AS term")
    rare = skew_join(rare, centroids.filter("code IS NULL").hint("merge"), "term")
    dot_products = F.expr(
        _topic_array_sql("sum(weight / length * centroids[{topic}])", topics)
    )
    common = common.groupBy("id").agg(dot_products.alias("common"))
    rare = rare.groupBy("id").agg(dot_products.alias("rare"))
    cosines_sql = _topic_array_sql(
        "float(ifnull(common[{topic}], 0) + ifnull(rare[{topic}], 0))", topics
    )
    scored = common.join(rare, "id", "full").selectExpr(
        "id", f"{cosines_sql} AS cosines"
    )
    return scored.selectExpr(
        "id", "int(array_position(cosines, array_max(cosines)) - 1) AS topic"
    )


def _build_topic_labels(model: DataFrame) -> DataFrame:
    """Label each topic with the terms whose centroid components most exceed their mean across all topics."""
    mean_sql = "aggregate(centroids, 0D, (total, component) -> total + component) / size(centroids) AS mean"
    components = model.selectExpr("*", mean_sql).selectExpr(
        "term", "mean", "posexplode(centroids) AS (topic, component)"
    )
    top_terms = top_k(
        components.filter("component > 0"),
        ["topic"],
        [F.expr("float(mean - component)"), "term"],
        NUM_LABEL_TERMS,
    )
    label_sql = (
        "array_join(sort_array(collect_list(struct(rank, term))).term, ' ') AS label"
    )
    return top_terms.groupBy("topic").agg(F.expr(label_sql))
