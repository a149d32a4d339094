"""Suggest a parent for each orphaned subtree, based on the names of rooted categories.

The model is a decision list (Yarowsky, 1994). A *cue* is a feature made of a word, its position in
a name, and a scope. Each cue has one rule, which predicts the rooted parent with the most
occurrences of the word in its own name and its children's names. A rule's confidence is the holdout
accuracy of rules of the same kind, and each orphan uses the highest-confidence rule among its cues.
This avoids pairwise comparison of orphans and candidate parents, even for very common words.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, lower, regexp_extract_all

from kinpath.functions.ids import top_level_reason
from kinpath.operators.climb import topmost
from kinpath.operators.joins import skew_join
from kinpath.operators.latest import aggregate_by
from kinpath.operators.lineage import TOP_ID, fold_to_top
from kinpath.storage.scratch import materialize

# The prefix of ids such as "shop:1234" scopes words by catalog. Unprefixed ids share one scope.
ID_NAMESPACE = "lower(trim(regexp_extract(id, '^([^:]*):')))"

_CUE_KEYS = ["scope", "place", "word"]
_WORD_POSITIONS = "array('first', 'inner', 'last')"
_HOLDOUT_FRACTION = 0.2
# Pseudo-count of failures added to each rule kind, which shrinks its confidence towards zero.
_CONFIDENCE_SMOOTHING = 5


def suggest_parents(
    nodes: DataFrame, details: DataFrame, scope: str = ID_NAMESPACE
) -> DataFrame:
    """Return one row per orphaned top-level node, with the rooted node suggested as its parent.

    ``confidence`` is the holdout accuracy of similar suggestions, and ``evidence`` is the deciding
    word, if any. An unnamed orphan is matched on the names of its children. ``nodes`` must have
    ``is_parent``, and ``scope`` is a SQL expression that derives a node's catalog from ``id``.
    """
    resolved = fold_to_top(
        nodes.withColumn("origin", top_level_reason()),
        "parent_id",
        "is_parent AS has_children",
        top_id=TOP_ID,
        origin=(topmost, "origin"),
    )
    name_tokens = details.select(
        expr("category_id AS id"),
        regexp_extract_all(lower("display_name"), lit(r"[\p{L}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    named_nodes = materialize(
        resolved.join(name_tokens, "id", "left").withColumns(
            {"words": expr("coalesce(words, array())"), "scope": expr(scope)}
        )
    )
    rules = _with_confidence(
        materialize(_learn_rules(named_nodes.where("origin = 'root'")))
    )

    orphans = named_nodes.where("origin != 'root'")
    cues = _extract_cues(orphans.where("depth <= 1"), "top_id", "depth")
    best_matches = aggregate_by(
        skew_join(cues, rules, _CUE_KEYS),
        ["top_id"],
        best="max(struct(depth = 0 AND has_name AS by_own_name, confidence, parent_id, word))",
    )
    subtree_sizes = orphans.groupBy("top_id", "origin").agg(
        expr("count(*) AS node_count")
    )
    return subtree_sizes.join(best_matches, "top_id", "left").selectExpr(
        "top_id AS id",
        "origin",
        "node_count",
        "best.parent_id AS suggested_parent_id",
        "best.confidence AS confidence",
        "nullif(best.word, '') AS evidence",
    )


def _extract_cues(nodes: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each name into one cue per word, plus two blank fallbacks: scoped and global."""
    words_expr = "posexplode(concat(words, array('', ''))) AS (index, word)"
    return nodes.selectExpr(
        *keep_cols, "scope", "size(words) AS length", words_expr
    ).selectExpr(
        *keep_cols,
        "IF(index > length, '', scope) AS scope",
        """CASE index WHEN length + 1 THEN 'any' WHEN length THEN 'scope'
           WHEN 0 THEN 'first' WHEN length - 1 THEN 'last' ELSE 'inner' END AS place""",
        "word",
        "length > 0 AS has_name",
    )


def _count_support(rooted_nodes: DataFrame) -> DataFrame:
    """Count matching children per cue and parent, with the word's position in the parent's name."""
    parent_cues = (
        _extract_cues(rooted_nodes.where("has_children"), "id")
        .where("word != ''")
        .selectExpr(
            "id AS parent_id",
            "scope",
            "word",
            f"array_position({_WORD_POSITIONS}, place) AS own_place",
            f"explode({_WORD_POSITIONS}) AS place",
        )
    )
    is_held_out = expr(f"xxhash64(id) / pow(2, 64) + 0.5 < {_HOLDOUT_FRACTION}")
    children = rooted_nodes.where("depth > 0").withColumn("is_held_out", is_held_out)
    return (
        _extract_cues(children, "parent_id", "is_held_out")
        .unionByName(parent_cues, allowMissingColumns=True)
        .groupBy(*_CUE_KEYS, "parent_id")
        .agg(
            expr("count(is_held_out) AS children"),
            expr("count_if(is_held_out) AS held_out"),
            expr("coalesce(min(own_place), 0) AS own_place"),
        )
    )


def _learn_rules(rooted_nodes: DataFrame) -> DataFrame:
    """Learn each cue's final rule, plus a trial rule fit without the holdout and scored on it."""

    def votes_expr(child_count: str) -> str:
        return f"{child_count} + int(own_place > 0)"

    def best_rule_expr(child_count: str) -> str:
        return f"""max(struct({votes_expr(child_count)} AS votes, -own_place AS own_place, parent_id,
                              {child_count} AS children, held_out))"""

    def rule_kind_expr(rule: str) -> str:
        return f"""concat_ws('/', place, {rule}.own_place, least({rule}.children, 3),
                             floor(try_divide(3 * {rule}.votes, {rule}_total)))"""

    return aggregate_by(
        _count_support(rooted_nodes),
        _CUE_KEYS,
        final=best_rule_expr("children"),
        final_total=f"sum({votes_expr('children')})",
        trial=best_rule_expr("children - held_out"),
        trial_total=f"sum({votes_expr('children - held_out')})",
        tries="sum(held_out)",
    ).selectExpr(
        *_CUE_KEYS,
        "final.parent_id AS parent_id",
        f"{rule_kind_expr('final')} AS kind",
        f"{rule_kind_expr('trial')} AS trial_kind",
        "trial.held_out AS hits",
        "tries",
    )


def _with_confidence(rules: DataFrame) -> DataFrame:
    """Add ``confidence``: the smoothed holdout accuracy of trial rules of the same kind."""
    confidence_by_kind = rules.groupBy(expr("trial_kind AS kind")).agg(
        expr(f"sum(hits) / (sum(tries) + {_CONFIDENCE_SMOOTHING}) AS confidence")
    )
    # Safe to broadcast: a kind combines four fields with at most five distinct values each.
    scored_rules = rules.join(broadcast(confidence_by_kind), "kind", "left")
    return scored_rules.selectExpr(
        *_CUE_KEYS, "parent_id", "coalesce(confidence, 0) AS confidence"
    )
