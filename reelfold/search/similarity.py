"""More-like-this search: find the most similar documents for each document, based on their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.ids import with_packed_ids
from reelfold.functions.relevance import ranking_order, idf
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.search.index import TextIndex
from reelfold.workspace import materialize

# Besides single terms, a document is indexed by its top-N terms by weight for each N here, and by its full term set.
TERM_SET_SIZES = (2, 4)

# Rows fan out after most shuffles here, so partitions are sized by term count rather than by shuffle bytes.
TERMS_PER_TASK = 200_000


def find_similar_documents(
    index: TextIndex, size: int = 5, search_width: int = 8
) -> DataFrame:
    """Return ``id, other_id, rank, similarity`` for a single-field index, ranked by TF-IDF cosine similarity.

    Scores are exact, but candidate generation is approximate (champion lists, as in Manning, Raghavan and
    Schuetze, "Introduction to Information Retrieval", 2008). Each term keeps its top ``search_width`` documents
    by weight, and each document probes the lists of its top ``search_width`` terms by estimated score contribution.
    The best candidates are then rescored on their full vectors. This bounds the work per document, regardless
    of how common its terms are or how many duplicates it has.
    """
    [total_terms] = index.fields.selectExpr("ifnull(sum(total_length), 0)").first()
    num_partitions = max(
        index.fields.sparkSession.sparkContext.defaultParallelism,
        total_terms // TERMS_PER_TASK,
    )
    vectors = materialize(_build_normalized_vectors(index, num_partitions))
    term_weights = _build_lookup_keys(vectors)

    top_postings = top_k(
        term_weights, ["term"], [F.desc("weight"), "doc"], max(search_width, size + 1)
    )
    champion_lists = materialize(
        top_postings.selectExpr(
            "term", "doc AS other", "weight AS other_weight", "rank"
        )
    )
    # A term's top-ranked document may be the query document itself, so estimate its contribution from rank 2.
    probe_candidates = skew_join(
        term_weights,
        champion_lists.filter("rank = 2").select("term", "other_weight"),
        "term",
    )
    estimated_score = F.expr("weight * other_weight")
    probes = top_k(
        probe_candidates.repartition(num_partitions, "doc"),
        ["doc"],
        [estimated_score.desc(), "term"],
        search_width,
    )
    candidates = (
        skew_join(probes.select(term_weights.columns), champion_lists, "term")
        .filter("doc != other")
        .repartition(num_partitions, "doc")
        .groupBy("doc", "other")
        .agg(F.expr("float(sum(weight * other_weight)) AS overlap"))
    )
    top_candidates = top_k(
        candidates, ["doc"], [F.desc("overlap"), "other"], max(search_width, size)
    )

    other_vectors = vectors.selectExpr(
        "doc AS other",
        "id AS other_id",
        "terms AS other_terms",
        "weights AS other_weights",
    )
    # map_zip_with uses a hash table, so scoring vectors of m and n terms costs O(m + n) rather than O(m * n).
    products_sql = """map_zip_with(map_from_arrays(terms, weights), map_from_arrays(other_terms, other_weights),
        (term, weight, other_weight) -> ifnull(weight * other_weight, 0))"""
    cosine_sql = f"aggregate(map_values({products_sql}), 0D, (total, product) -> total + product) AS similarity"
    pairs = skew_join(top_candidates, other_vectors, "other").repartition(
        num_partitions, "doc"
    )
    scored = pairs.join(vectors.repartition(num_partitions, "doc"), "doc").selectExpr(
        "doc", "id", "other_id", cosine_sql
    )
    ranked = top_k(scored, ["doc", "id"], ranking_order("similarity", "other_id"), size)
    return ranked.select("id", "other_id", "rank", "similarity")


def _build_lookup_keys(vectors: DataFrame) -> DataFrame:
    """Return ``doc, term, weight`` for each document's terms and hashed term sets, which act as synthetic terms.

    Duplicates made up of common words miss the single-term champion lists, but still match on their term sets.
    """
    set_sizes_sql = ", ".join(
        f"least({set_size}, size(terms))" for set_size in TERM_SET_SIZES
    )
    term_set_sql = """struct(
        xxhash64(sort_array(slice(terms, 1, count))),
        sqrt(aggregate(slice(weights, 1, count), 0D, (total, weight) -> total + weight * weight)))"""
    all_sets_sql = f"transform(array_remove(array_distinct(array({set_sizes_sql}, size(terms))), 1), count -> {term_set_sql})"
    return union_all(
        vectors.selectExpr("doc", f"inline({keys_sql}) AS (term, weight)")
        for keys_sql in ("arrays_zip(terms, weights)", all_sets_sql)
    )


def _build_normalized_vectors(index: TextIndex, tasks: int) -> DataFrame:
    """Return L2-normalized TF-IDF vectors as ``id, doc, terms, weights``, with terms in descending weight order.

    ``doc`` and the terms are 64-bit hashes to reduce shuffle size. A term that occurs in only one document
    contributes to its norm but is dropped from the vector, since it cannot match any other document.
    """

    def aggregate_by_document(postings: DataFrame) -> DataFrame:
        return (
            skew_join(
                postings, index.with_field_statistics(index.terms), ["field", "term"]
            )
            .selectExpr(
                "id", "tf", "units", "doc_freq", "if(doc_freq > 1, term, NULL) AS term"
            )
            .withColumn("weight", F.col("tf") * idf("units", "doc_freq"))
            .repartition(tasks, "id")
            .groupBy("id")
            .agg(
                F.expr("sqrt(sum(weight * weight)) AS length"),
                F.expr(
                    "collect_list(if(term IS NULL, NULL, struct(weight, xxhash64(term) AS term))) AS shared"
                ),
            )
        )

    grouped = with_packed_ids(index.postings, ["id"], aggregate_by_document).filter(
        "size(shared) > 0"
    )
    grouped = grouped.withColumn("shared", F.sort_array("shared", asc=False))
    normalized_weights_sql = (
        "transform(shared.weight, weight -> weight / length) AS weights"
    )
    return grouped.selectExpr(
        "id", "xxhash64(id) AS doc", "shared.term AS terms", normalized_weights_sql
    )
