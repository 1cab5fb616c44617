"""Recommend earlier patents that are likely missing from a patent's citations.

Candidates come from association rules of the form "cites A => may cite B". A rule is based on
either co-citation (A and B are often cited together) or a direct citation (A cites B). A logistic
regression trained on the existing citations scores the candidates.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    rint,
    sequence,
    when,
    xxhash64,
)

from linemill.operators.columns import union_all
from linemill.operators.graph.degrees import degrees
from linemill.operators.graph.shared_sources import pairs_with_shared_sources
from linemill.operators.joins import skew_aware_join, many_to_many_join
from linemill.operators.linear import fit_linear
from linemill.operators.ranking import top_n_rows
from linemill.plans.citations.edges import materialize_edges
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot, materialize

# Smoothing term added to the confidence denominator, so that 2/2 scores lower than 20/20.
_PRIOR_CITATION_COUNT = 5

# Longer reference lists are down-weighted, as they are weaker evidence that patents are related.
_MAX_FULL_WEIGHT_OUT_DEGREE = 20
# Above the maximum weight of one citing patent, so a co-citation rule needs at least two.
_MIN_SUPPORT = 1.1
_RANKING_PAGE_SIZE = 256
# Patents with more references than this have their candidates sharded across several tasks.
_SHARD_REFERENCES = 1000


def suggest_citations(
    edges: DataFrame, per_patent: int = 5, min_confidence: float = 0.05
) -> DataFrame:
    """Return the top uncited earlier patents as ``(patent, place, suggested_patent, score)``.

    A rule A => B holds if several patents cite both and make up at least ``min_confidence`` of
    those citing A, or if A cites B, weighted inversely to A's out-degree. ``score`` is the
    predicted citation probability. Patents that match no rule get no suggestions.
    """
    # Each citation yields about one evidence row per patent co-cited with or cited by its target.
    neighbour_count = least(
        col("in_degree") + col("out_degree"), lit(_SHARD_REFERENCES)
    )
    patent_degrees = Snapshot(
        degrees(edges), evidence=F.sum(col("out_degree") * neighbour_count)
    )
    with settings.shuffles_sized_for(
        edges.sparkSession, patent_degrees.metrics["evidence"] or 0
    ):
        candidate_features = _build_candidate_features(
            edges, patent_degrees, min_confidence
        )
        candidates = Snapshot(candidate_features, cited=count_if("is_cited"))
    features = [
        col(name) for name in candidates.rows.drop("src", "dst", "is_cited").columns
    ]
    log_odds = col("cocited_strength") + col("referred_strength")
    if 0 < candidates.metrics["cited"] < candidates.count:
        label = col("is_cited").cast("double").alias("label")
        examples = candidates.rows.groupBy(label, *features).agg(
            count("*").alias("weight")
        )
        regression = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4)
        log_odds = fit_linear(regression, examples, features)

    uncited = candidates.rows.filter(~col("is_cited")).select(
        col("src").alias("patent"),
        col("dst").alias("suggested_patent"),
        (1 / (1 + exp(-log_odds))).alias("score"),
    )
    ranked = top_n_rows(
        uncited, [desc("score"), "suggested_patent"], per_patent, per=["patent"]
    )
    return ranked.select("patent", "place", "suggested_patent", "score")


def suggest_most_cited(
    edges: DataFrame, patents: DataFrame, per_patent: int
) -> DataFrame:
    """Return ``(src, place, dst)`` for the most cited earlier patents each ``src`` does not cite.

    Paginates the ranking until every patent has enough suggestions or no earlier patents remain.
    """
    ranking = materialize(edges.groupBy("dst").agg((-count("*")).alias("rank")))
    pending = patents.select("src").distinct().withColumn("placed", lit(0))
    batches = [edges.selectExpr("src", "0 AS place", "dst").limit(0)]
    while True:
        earlier = ranking.filter(col("dst") < lit(pending.agg(F.max("src")).first()[0]))
        page = earlier.orderBy("rank", "dst").take(_RANKING_PAGE_SIZE)
        if not page:
            return union_all(batches)
        ranking = ranking.filter(
            f"array(rank, dst) > array({page[-1].rank}L, {page[-1].dst}L)"
        )
        page_ids = [row.dst for row in page]
        cited = edges.filter(col("dst").isin(page_ids)).groupBy("src")
        eligible = F.filter(lit(page_ids), lambda patent: patent < col("src"))
        uncited = array_except(eligible, coalesce("cited", array()))
        page_results = materialize(
            pending.join(
                cited.agg(collect_set("dst").alias("cited")), "src", "left"
            ).select(
                "src",
                "placed",
                F.slice(uncited, 1, per_patent - col("placed")).alias("picks"),
            )
        )
        exploded = page_results.select(
            "src", "placed", posexplode("picks").alias("offset", "dst")
        )
        batches.append(
            exploded.selectExpr("src", "placed + offset + 1 AS place", "dst")
        )
        pending = page_results.selectExpr("src", "placed + size(picks) AS placed")
        pending = pending.filter(col("placed") < per_patent)


def evaluate_held_out_recall(
    edges: DataFrame, per_patent: int = 5, holdout_modulus: int = 10
) -> DataFrame:
    """Hold out about one in ``holdout_modulus`` citations, train on the rest and compute recall@k.

    Returns one row per k (``suggestions``), with the holdout size (``hidden_count``) and the
    recall of both the model and the :func:`suggest_most_cited` baseline.
    """
    is_held_out = pmod(xxhash64("src", "dst"), lit(holdout_modulus)) == 0
    train_edges = edges.filter(~is_held_out)
    test_edges = edges.filter(is_held_out)
    predictions = suggest_citations(train_edges, per_patent).selectExpr(
        "patent AS src", "suggested_patent AS dst", "place"
    )
    baseline = suggest_most_cited(train_edges, test_edges, per_patent).toDF(
        "src", "popular_place", "dst"
    )

    def recall_at_k(rank_col: str) -> Column:
        return count_if(col(rank_col) <= col("suggestions")) / count("*")

    return (
        test_edges.join(predictions, ["src", "dst"], "left")
        .join(baseline, ["src", "dst"], "left")
        .withColumn("suggestions", explode(sequence(lit(1), lit(per_patent))))
        .groupBy("suggestions")
        .agg(
            count("*").alias("hidden_count"),
            recall_at_k("place").alias("model_recall"),
            recall_at_k("popular_place").alias("most_cited_recall"),
        )
    )


def _support_weight(out_degree: Column) -> Column:
    return least(lit(1.0), _MAX_FULL_WEIGHT_OUT_DEGREE / out_degree)


def _meets_rule_thresholds(support: Column, min_confidence: float) -> Column:
    return support >= greatest(lit(_MIN_SUPPORT), min_confidence * col("base"))


def _mine_association_rules(
    citations: DataFrame, patent_degrees: Snapshot, min_confidence: float
) -> DataFrame:
    """Return association rules ``dst => implied``, with the in-degree of each implied patent.

    Co-citation rules have a weighted support (``shared``) and the in-degree of ``dst`` (``base``).
    Direct-citation rules have a weight (``share``) of 1 / the out-degree of ``dst``.
    """
    both_directions = """inline(array(
        struct(a AS dst, b AS implied, a_degree AS base, b_degree AS implied_citers),
        struct(b AS dst, a AS implied, b_degree AS base, a_degree AS implied_citers)))"""
    edges = citations.select("src", "dst")
    cocitation_rules = (
        pairs_with_shared_sources(
            edges, weight=_support_weight, least_shared=_MIN_SUPPORT
        )
        .selectExpr(both_directions, "shared")
        .filter(_meets_rule_thresholds(col("shared"), min_confidence))
    )
    references = citations.selectExpr(
        "src AS dst", "dst AS implied", "1 / out_degree AS share"
    )
    direct_citation_rules = skew_aware_join(
        references,
        patent_degrees.rows.selectExpr(
            "vertex AS implied", "in_degree AS implied_citers"
        ),
        ["implied"],
        "left",
        right_bytes=patent_degrees.bytes,
    )
    return union_all([cocitation_rules, direct_citation_rules])


def _build_candidate_features(
    edges: DataFrame, patent_degrees: Snapshot, min_confidence: float
) -> DataFrame:
    """Build features for every earlier patent ``dst`` that a rule implies for ``src``.

    If ``src`` already cites ``dst``, that citation is excluded from its features (leave-one-out).
    This lets existing citations serve as training examples without target leakage.
    """
    out_degrees = patent_degrees.rows.selectExpr("vertex AS src", "out_degree")
    citations = materialize(
        skew_aware_join(
            edges, out_degrees, ["src"], "left", right_bytes=patent_degrees.bytes
        )
    )

    def confidence(excluded_count: int) -> Column:
        support = col("shared") - excluded_count * _support_weight(col("out_degree"))
        return when(
            _meets_rule_thresholds(support, min_confidence),
            support / (col("base") + _PRIOR_CITATION_COUNT),
        )

    is_cited = count("is_citation") > 0
    cited_confidence = confidence(excluded_count=1)
    uncited_confidence = confidence(excluded_count=0)
    raw_features = {
        "cocited_rules": when(is_cited, count(cited_confidence)).otherwise(
            count(uncited_confidence)
        ),
        "cocited_strength": 10
        * when(is_cited, F.sum(cited_confidence)).otherwise(F.sum(uncited_confidence)),
        "referred_rules": count("share"),
        "referred_strength": 10 * F.sum("share"),
        "citers": F.max("implied_citers") - is_cited.cast("int"),
    }
    # Round to 0.1 so that candidates with equal features collapse into one weighted training row.
    features = [
        (rint(10 * log1p(coalesce(value, lit(0)))) / 10).alias(name)
        for name, value in raw_features.items()
    ]
    rules = materialize(
        _mine_association_rules(citations, patent_degrees, min_confidence)
    )
    implied = many_to_many_join(citations, rules, ["dst"]).drop("dst")
    cited = citations.selectExpr(
        "src", "out_degree", "dst AS implied", "true AS is_citation"
    )
    shard = pmod(F.hash("implied"), ceil(col("out_degree") / _SHARD_REFERENCES))
    # Keep each patent's candidates contiguous so top-N can prune them before the next shuffle.
    return (
        union_all([implied, cited])
        .filter(col("implied") < col("src"))
        .withColumn("shard", shard)
        .repartition(
            settings.get_shuffle_partitions(edges.sparkSession), "src", "shard"
        )
        .groupBy("src", "shard", col("implied").alias("dst"))
        .agg(is_cited.alias("is_cited"), *features)
        .filter("cocited_rules + referred_rules > 0")
        .drop("shard")
        .sortWithinPartitions("src")
    )


def citation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five earlier patents most likely to be missing from each patent's citations."""
    return suggest_citations(materialize_edges(spark, data_dir))


def citation_suggestion_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the suggestions on held-out citations."""
    return evaluate_held_out_recall(materialize_edges(spark, data_dir))
