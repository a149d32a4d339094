"""Finding license texts in documents by diagonal voting, with built-in functions only.

Where a document quotes a template, its word k-grams meet the template's at a constant offset: they
lie on one diagonal. An inserted or a dropped word shifts the rest to a neighbouring diagonal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    xxhash64,
)

from kinpath.llm.columns import (
    doc_id_from_key,
    document_key,
    literal_table,
    normalized_words,
)
from kinpath.llm.license_texts import TEMPLATES, LicenseTemplate
from kinpath.operators.joins import join_lookup_table
from kinpath.storage.scratch import materialize, materialize_with_metrics

# Each distinct word of a template is spelled as one character from here on, for ``levenshtein``.
_FIRST_SYMBOL = 0x10000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """``doc_id, n_words, matches`` for every row, where the matches are in the order of the text.

    A match has its ``first_word`` and ``last_word``, counted from 0, the ``template`` by its place
    in ``templates``, its ``label`` and a ``similarity``: 1 less the word edits per template word.
    Words are compared without ASCII case and punctuation. A template that must occur word for word
    matches at every place where it does. For the others, diagonals up to ``max_drift`` apart are
    merged, and the words around them are fetched and compared with the template. Of such matches
    that mostly overlap only the most similar stay, all of them if they tie.

    Null and empty texts have no words and no matches. Each row is judged by its text alone, so ids
    and repeated rows do not matter. Only the k-grams that meet a template are shuffled, and the
    texts once if the spans to fetch are too many to broadcast.
    """
    spelled, seen = materialize_with_metrics(
        _encode_templates(documents, templates), shortest="min(size(words))"
    )
    if not 2 <= gram_words <= (seen["shortest"] or 0):
        raise ValueError(
            "gram_words must be at least 2, and no more than any template's words"
        )
    positions = _explode_ngrams(spelled, "template", gram_words).where(
        f"at + {gram_words} <= n_words"
    )
    positions = positions.selectExpr(
        "hash", "gram AS wanted", "template", "at AS position"
    )

    # A text's last, partial k-gram meets no template, and stands for its row in the result.
    stands_for_row = "at IS NULL OR at = n_words - 1"
    texts = documents.select(document_key(), normalized_words("text").alias("words"))
    met = materialize(
        join_lookup_table(
            _explode_ngrams(texts, "key", gram_words),
            materialize(positions),
            "hash",
            "left",
        )
        .where(f"gram = wanted OR {stands_for_row}")
        .select("key", "n_words", "at", "template", "position")
    )
    details = materialize(spelled.drop("words", "spelling"))
    spans = _merge_diagonals(
        met.where(f"NOT ({stands_for_row})"), details, gram_words, max_drift
    )
    matches = _verify_matches(spans, documents, spelled)
    rows = met.where(stands_for_row).join(matches, "key", "left")
    return rows.select(
        doc_id_from_key("key").alias("doc_id"),
        col("n_words").cast("bigint"),
        coalesce("matches", array()).alias("matches"),
    )


def _encode_templates(
    documents: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    numbered = literal_table(
        documents.sparkSession,
        ((number, *template) for number, template in enumerate(templates)),
        "template INT, label STRING, text STRING, min_similarity DOUBLE",
    )
    # The margin keeps rounding from excluding a text that is exactly as similar as it must be.
    allowed = "int(floor((1 - min_similarity) * size(words) + 1e-9)) AS allowed"
    return (
        numbered.withColumn("words", normalized_words("text"))
        .selectExpr("template", "label", "words", "size(words) AS length", allowed)
        .withColumn("spelling", _encode_words_as_chars("words"))
    )


def _encode_words_as_chars(of: str) -> Column:
    """A character for each word, by its place in a template's ``words``; one for all others."""
    code_point = f"lpad(hex({_FIRST_SYMBOL} + array_position(words, word)), 8, '0')"
    character = f"decode(unhex({code_point}), 'UTF-32')"
    return expr(f"array_join(transform({of}, word -> {character}), '')")


def _explode_ngrams(texts: DataFrame, owner: str, gram_words: int) -> DataFrame:
    """The ``gram`` that begins ``at`` each word, and its ``hash``; one row if there is no word."""
    shifted = ", ".join(
        f"slice(words, {n + 1}, size(words)) AS w{n}" for n in range(gram_words)
    )
    parts = ", ".join(f"w{n}" for n in range(gram_words))
    return (
        texts.selectExpr(
            owner, "size(words) AS n_words", f"struct({shifted}) AS shifted"
        )
        .select(owner, "n_words", "shifted.*")
        .selectExpr(
            owner, "n_words", f"posexplode_outer(arrays_zip({parts})) AS (at, parts)"
        )
        .select(owner, "n_words", "at", "parts.*")
        .selectExpr(owner, "n_words", "at", f"concat_ws(' ', {parts}) AS gram")
        .withColumn("hash", xxhash64("gram"))
    )


def _merge_diagonals(
    votes: DataFrame, details: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """``key, template, diagonal``: the strongest of each run of neighbouring diagonals.

    An edit spoils ``gram_words`` votes at most, so a run with too few of them is left out. Where no
    edit is allowed, that leaves the diagonals on which every k-gram of the template was found.
    """
    diagonals = votes.groupBy("key", "template", expr("at - position AS diagonal")).agg(
        expr("size(collect_set(position)) AS votes")
    )
    in_order = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(in_order)
    return (
        join_lookup_table(diagonals, details, "template")
        .withColumn("is_apart", gap > expr(f"IF(allowed > 0, {max_drift}, 0)"))
        .withColumn("span", count_if("is_apart").over(in_order))
        .groupBy("key", "template", "span", "label", "length", "allowed")
        .agg(
            expr("max_by(diagonal, struct(votes, -diagonal)) diagonal"),
            expr("sum(votes) n"),
        )
        .where(f"n >= length + 1 - {gram_words} * (allowed + 1)")
        .drop("span", "n")
    )


def _align_spans(
    spans: DataFrame, documents: DataFrame, spelled: DataFrame
) -> DataFrame:
    """The spans whose real words are within the allowed ``edits``, and where those begin and end.

    First the end and then the start is moved from the diagonal to where the edits are fewest.
    """

    def edits(start: str, stop: str) -> str:
        return (
            f"levenshtein(substring(quoted, {start} + 1, {stop} - {start}), spelling)"
        )

    def best(bound: str, cost: str) -> Column:
        places = f"sequence(greatest({bound} - reach, 0), least({bound} + reach, length(quoted)))"
        trial = (
            f"struct({cost} AS edits, abs(place - {bound}) AS shift, place AS place)"
        )
        return expr(f"array_min(transform({places}, place -> {trial})).place")

    wanted = materialize(
        spans.withColumn("skipped", expr("greatest(diagonal - allowed, 0)"))
        .withColumn("taken", expr("diagonal + length + allowed - skipped"))
        .groupBy("key")
        .agg(expr("collect_list(struct(template, diagonal, skipped, taken)) AS spans"))
    )
    excerpt = (
        "struct(span AS span, slice(text, span.skipped + 1, span.taken) AS excerpt)"
    )
    excerpts = materialize(
        join_lookup_table(documents.select(document_key(), "text"), wanted, "key")
        .select("key", "spans", explode(array(normalized_words("text"))).alias("text"))
        .selectExpr("key", f"inline(transform(spans, span -> {excerpt}))")
        .select("key", "span.*", "excerpt")
        .distinct()
    )
    return materialize(
        join_lookup_table(excerpts, spelled, "template")
        .withColumn("quoted", _encode_words_as_chars("excerpt"))
        .withColumn("start", expr("greatest(diagonal - skipped, 0)"))
        .withColumn("stop", expr("least(diagonal - skipped + length, size(excerpt))"))
        .withColumn("reach", expr(f"least({edits('start', 'stop')}, allowed)"))
        .withColumn("stop", best("stop", edits("start", "place")))
        .withColumn("start", best("start", edits("place", "stop")))
        .selectExpr(
            *("key", "template", "label", "length", "allowed"),
            "skipped + start AS first_word",
            "skipped + stop - 1 AS last_word",
            f"{edits('start', 'stop')} AS edits",
        )
    ).where("edits <= allowed")


def _verify_matches(
    spans: DataFrame, documents: DataFrame, spelled: DataFrame
) -> DataFrame:
    """``key, matches``: the spans that are within the allowed edit distance of their template."""
    spans, seen = materialize_with_metrics(spans, may_differ="any(allowed > 0)")
    whole = {
        "first_word": "diagonal",
        "last_word": "diagonal + length - 1",
        "edits": "0",
    }
    verified = spans.where("allowed = 0").withColumns(
        {n: expr(e) for n, e in whole.items()}
    )
    if seen["may_differ"]:
        aligned = _align_spans(spans.where("allowed > 0"), documents, spelled)
        verified = verified.select(aligned.columns).union(aligned)
    match = "struct(first_word, last_word, template, label, 1 - edits / length AS similarity)"
    matches = verified.groupBy("key").agg(
        expr(f"collect_list({match}) FILTER (WHERE allowed = 0) AS exact"),
        expr(f"collect_list({match}) FILTER (WHERE allowed > 0) AS near"),
    )
    overlaps = "(it.first_word + it.last_word) / 2 BETWEEN rival.first_word AND rival.last_word"
    beaten = f"exists(near, rival -> rival.similarity > it.similarity AND {overlaps})"
    standing = f"sort_array(exact || filter(near, it -> NOT {beaten}))"
    return matches.selectExpr("key", f"{standing} AS matches")
