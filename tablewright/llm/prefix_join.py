"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Under a global token order, two similar sets must share a token within a short prefix of each. Sets with the same
size and prefix form a *group*, and only groups are indexed. Candidate group pairs are pruned by size and positional
filters; the members of the remaining pairs are then verified against their full sets.

Each document is represented by the 64-bit hashes of its distinct ``width``-word shingles, after ASCII lowercasing.
A text with fewer words yields a single shingle. A null text or one without words yields the empty set and matches
nothing. Ids must be integers. Rows are deduplicated by id, keeping the lexicographically greatest text, and rows
with a null id are ignored.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, evaluate_once, make_struct
from tablewright.llm.components import min_connected_ids
from tablewright.llm.frames import (
    materialization_settings,
    unique_column_name,
    to_utf8_bytes,
)
from tablewright.llm.shingle_order import ordered_sets
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize, materialize_with_metrics, release

_POSTING_COLUMNS = ("head", "side", "size", "reach")
_PAIRS_PER_POSTING = 16
"""Maximum number of unresolved pairs per posting to verify directly instead of running another leader round."""


@dataclass(frozen=True)
class SimilarPairs:
    links: DataFrame
    """``left_id``, ``right_id`` and ``jaccard`` for each pair of distinct sets that meets the threshold."""
    membership: DataFrame
    """Maps each ``doc_id`` to the ``representative_id`` that identifies its set in :attr:`links`."""


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for each document.
    Two documents are linked if their Jaccard similarity is at least ``threshold``. A pair is skipped only when it
    is already connected, so a large cluster of near-duplicates costs about one verification per member.
    """
    with materialization_settings(docs.sparkSession):
        prefix_join = _PrefixJoin(docs, threshold, width, doc_id, text)
        labelled = prefix_join.membership().join(
            prefix_join.components(), "node", "left"
        )
        result = materialize(
            labelled.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "node").alias("component_id"),
            )
        )
        release(*prefix_join.steps)
    return result


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping one row for the minimum document id in each connected component.

    All columns are preserved. Rows with a null id are always kept.
    """
    components = near_duplicate_components(docs, threshold, width, doc_id, text)
    other_id = unique_column_name(docs, "_other_id")
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(other_id)
    )
    deduped = _deduplicate_by_id(docs, doc_id, text).join(
        duplicate_ids, column(doc_id) == F.col(other_id), "left_anti"
    )
    return deduped.union(docs.filter(column(doc_id).isNull()))


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return all similar pairs rather than just components. Documents with equal sets share one representative."""
    with materialization_settings(docs.sparkSession):
        prefix_join = _PrefixJoin(docs, threshold, width, doc_id, text)
        singletons = prefix_join.members.withColumn("component", F.col("node"))
        postings = prefix_join.postings(
            prefix_join.groups.withColumn("side", F.col("head"))
        )
        links = prefix_join.verify(
            prefix_join.unsettled_pairs(singletons, postings, postings)
        )
        membership = prefix_join.membership().select(
            "doc_id", F.col("node").alias("representative_id")
        )
        result = SimilarPairs(
            materialize(links.toDF("left_id", "right_id", "jaccard")),
            materialize(membership),
        )
        release(*prefix_join.steps)
    return result


def _deduplicate_by_id(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return one row per non-null id, keeping the lexicographically greatest text.

    Checking the ids for duplicates first avoids shuffling the texts in the common case where there are none.
    """
    with_id = docs.filter(column(doc_id).isNotNull())
    if (
        with_id.select(column(doc_id).alias("id"))
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return with_id
    rows = with_id.select(
        column(doc_id).alias("id"),
        to_utf8_bytes(text).alias("text"),
        F.struct("*").alias("row"),
    )
    return (
        rows.groupBy("id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


class _PrefixJoin:
    """A prefix-filtered self-join and its materialized intermediate results.

    A *node* is a distinct set that may have a match, identified by its minimum document id. A group is identified
    by its minimum node, its *head*. Data is pre-aggregated before each shuffle. Hot tokens are salted, and adaptive
    query execution is configured to split joins that are skewed on a set, group or component.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, doc_id: str, text: str
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self.above = ratio.numerator
        self.below = ratio.denominator
        self.steps: list[DataFrame] = []

        texts = docs.select(
            column(doc_id).cast("long").alias("doc_id"),
            to_utf8_bytes(text).alias("text"),
        )
        texts = _deduplicate_by_id(texts, "doc_id", "text")
        (total_bytes,) = texts.agg(F.sum(F.length("text"))).first()
        size, shared = F.col("size"), F.col("shared")
        # Two sets are equal if their shared tokens match and neither has any other tokens.
        unique_set_id = F.when(F.array_size(shared) < size, F.col("doc_id"))
        set_key = make_struct(
            first=F.get(shared, 0), digest=F.xxhash64(shared), alone=unique_set_id
        )
        sets = ordered_sets(texts, total_bytes, width, ratio)
        self.sets = self._store(
            sets.withColumn("identity", F.when(F.array_size(shared) > 0, set_key))
        )

        min_overlap = F.expr(
            f"(size * {self.above} + {self.below - 1}) div {self.below}"
        )
        self.nodes = self._store(
            self.sets.filter(F.col("identity").isNotNull())
            .groupBy("identity", "size")
            .agg(F.min("doc_id").alias("node"), F.first(shared).alias("shared"))
            .withColumn(
                "prefix",
                F.slice(
                    shared, 1, (F.array_size(shared) - min_overlap + 1).cast("int")
                ),
            )
            .withColumn(
                "group",
                make_struct(first=shared[0], size=size, digest=F.xxhash64("prefix")),
            )
        )
        self.groups = self._store(
            self.nodes.groupBy("group")
            .agg(
                F.min("node").alias("head"),
                F.first("prefix").alias("prefix"),
                F.first("size").alias("size"),
            )
            .withColumn("least_overlap", min_overlap)
        )
        heads = self.groups.select("group", "head")
        self.members = self._store(
            self.nodes.join(heads, "group").select("node", "head")
        )

    def _store(self, df: DataFrame) -> DataFrame:
        self.steps.append(materialize(df))
        return self.steps[-1]

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``size`` and ``node``. A document with no possible match is its own node."""
        sets = self.sets.select("doc_id", "size", "identity")
        matchable = sets.join(self.nodes.select("identity", "node"), "identity")
        return matchable.unionByName(
            sets.filter(F.col("identity").isNull()).withColumn("node", F.col("doc_id"))
        )

    def components(self) -> DataFrame:
        """Label each ``node`` with its ``component``, the minimum node connected to it.

        Each node is first compared with its group's head and with one leader per prefix token, which connects
        nearly all similar nodes. The remaining cross-component pairs are then verified exhaustively.
        """
        members = self.members.withColumn("component", F.col("node"))
        postings = self.postings(self.groups.withColumn("side", F.col("head")))
        pairs = self._pairs_with_leaders(postings, postings).union(
            self.members.select("head", "node")
        )
        prev_pair_count = float("inf")
        while True:
            members = self._connect(members, pairs)
            minority_postings, postings, pair_count, posting_count = self._contested(
                members
            )
            if (
                pair_count <= _PAIRS_PER_POSTING * posting_count
                or 2 * pair_count > prev_pair_count
            ):
                members = self._connect(
                    members, self.unsettled_pairs(members, minority_postings, postings)
                )
                return members.select("node", "component")
            pairs = self._pairs_with_leaders(minority_postings, postings)
            prev_pair_count = pair_count

    def postings(self, groups: DataFrame) -> DataFrame:
        """Build the inverted index, with one row per group and prefix token.

        ``reach`` is the size of the largest set that could still be similar if this were the first common token.
        """
        with_prefix_length = groups.select("*", F.array_size("prefix").alias("listed"))
        tokens = with_prefix_length.select(
            "head",
            "side",
            "size",
            "listed",
            "least_overlap",
            F.posexplode("prefix").alias("position", "token"),
        )
        remaining = "(least_overlap + listed - position - 1)"
        max_match_size = F.expr(
            f"{remaining} * {self.above + self.below} div {self.above} - size"
        )
        return tokens.select(
            "token", "head", "side", "size", max_match_size.alias("reach")
        )

    def _pairs_with_leaders(
        self, eligible: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Pair each posting's members with its token's leader, the ``eligible`` head with the highest reach/size."""
        score = F.struct(F.col("reach") / F.col("size"), -F.col("head"))
        leaders = eligible.groupBy("token").agg(
            F.max_by(F.struct(*_POSTING_COLUMNS), score).alias("leader")
        )
        pairs = _candidate_pairs(
            postings, leaders.select("token", "leader.*")
        ).distinct()
        return pairs.join(self.members, "head").select("node", "other_head")

    def _contested(self, members: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
        """Find the postings of tokens that span multiple components.

        Returns the postings outside each token's largest component, all postings of those tokens, the number of
        pairs between the two, and the total posting count. A group whose members span several components has a
        null ``side`` and always counts as outside.
        """
        group_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        )
        postings = self.postings(
            self.groups.join(
                members.groupBy("head").agg(group_component.alias("side")), "head"
            )
        )
        count_in_component = F.when(
            F.col("side").isNotNull(), F.col("count")
        ).otherwise(0)
        tokens, metrics = materialize_with_metrics(
            postings.groupBy("token", "side")
            .count()
            .groupBy("token")
            .agg(
                F.max_by("side", count_in_component).alias("largest"),
                F.sum("count").alias("listed"),
                (F.sum("count") - F.max(count_in_component)).alias("outside"),
            )
            .filter("outside > 0 AND listed > 1"),
            pairs=F.sum(F.col("listed").cast("double") * F.col("outside")),
            listed=F.sum("listed"),
        )
        self.steps.append(tokens)
        spanning_postings = self._store(
            postings.join(tokens.select("token", "largest"), "token")
        )
        minority_postings = spanning_postings.filter(
            F.col("side").isNull() | (F.col("side") != F.col("largest"))
        )
        return (
            minority_postings,
            spanning_postings,
            metrics["pairs"] or 0,
            metrics["listed"] or 0,
        )

    def unsettled_pairs(
        self, members: DataFrame, other_postings: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Expand candidate group pairs, including self-pairs, into pairs of nodes in different components."""
        labels = members.select("head", "component").distinct()
        self_pairs = (
            labels.groupBy("head")
            .count()
            .filter(F.col("count") > 1)
            .select("head", "head")
        )
        pairs = _canonicalize_pairs(
            _candidate_pairs(postings, other_postings).union(self_pairs)
        ).toDF("head", "other_head")
        pairs = (
            pairs.join(labels, "head")
            .join(_with_other_prefix(labels), "other_head")
            .filter("component != other_component")
        )
        pairs = pairs.join(members, ["head", "component"]).join(
            _with_other_prefix(members), ["other_head", "other_component"]
        )
        return pairs.select("node", "other_node")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return ``source``, ``target`` and ``jaccard`` for each distinct node pair that meets the threshold."""
        sets = self.nodes.select("node", "size", "shared")
        pairs_with_sets = (
            self._store(
                _canonicalize_pairs(pairs).filter(F.col("source") != F.col("target"))
            )
            .join(sets.withColumnRenamed("node", "source"), "source")
            .join(sets.toDF("target", "other_size", "other_shared"), "target")
        )
        overlap = evaluate_once(
            F.array_size(F.array_intersect("shared", "other_shared")).cast("long")
        )
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        return (
            pairs_with_sets.select(
                "source", "target", "size", "other_size", overlap.alias("overlap")
            )
            .filter(F.col("overlap") * self.below >= union_size * self.above)
            .select(
                "source", "target", (F.col("overlap") / union_size).alias("jaccard")
            )
        )

    def _connect(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` and return ``members`` with the components of similar nodes merged."""
        existing_links = members.filter(F.col("node") != F.col("component")).select(
            "component", "node", F.lit(None)
        )
        links = self.verify(pairs).union(existing_links)
        links, metrics = materialize_with_metrics(
            links, all=F.count("*"), new=F.count("jaccard")
        )
        self.steps.append(links)
        if not metrics["new"]:
            return members
        labels = min_connected_ids(links.drop("jaccard"), metrics["all"])
        merged = members.join(labels, "node", "left")
        return self._store(
            merged.select(
                "node", "head", F.coalesce("least", "node").alias("component")
            )
        )


def _candidate_pairs(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Return pairs of heads that share a token, are not within one component and pass the positional filter."""
    is_candidate = F.expr(
        "head != other_head AND coalesce(side != other_side, true) AND size <= other_reach AND other_size <= reach"
    )
    other_postings = other_postings.select(
        "token", *(F.col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS)
    )
    return lookup_join(
        postings, other_postings, ["token"], "inner", is_candidate
    ).select("head", "other_head")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other")
    return edges.select(
        F.least(*edges.columns).alias("source"),
        F.greatest(*edges.columns).alias("target"),
    ).distinct()
