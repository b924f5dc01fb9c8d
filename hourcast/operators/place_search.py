"""Fuzzy free-text place search, for requests such as "weather in port quenlow" or a name with a typo.

Every word n-gram in a query is a candidate phrase. Phrases and names are normalized to their letters, and a
phrase matches a name within edit distance 1: a single deletion, insertion, substitution or adjacent
transposition. Matches are found by an equi-join on single-wildcard patterns. Each pattern keeps only its
top-ranked place, which avoids comparing a phrase with a list of names without losing any match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    size,
    when,
    zeroifnull,
)

from hourcast.functions.text import normalize_name, normalized_words, trim_name
from hourcast.operators.grouping import keep_last_per_key
from hourcast.operators.joins import LookupTable
from hourcast.operators.places import build_gazetteer, place_priority
from hourcast.scratch import materialize

# A match's base score is the number of letters shared by phrase and name, minus this penalty for a typo.
TYPO_PENALTY = 2

_PLACE_COLUMNS = ["place_id", "place_name", "latitude", "longitude"]

_WILDCARD_SUBSTITUTION = "concat(left({0}, i - 1), '?', substr({0}, i + 1))"
_WILDCARD_INSERTION = "concat(left({0}, i - 1), '?', substr({0}, i))"
_CHAR_DELETION = "concat(left({0}, i - 1), substr({0}, i + 1))"
_CHAR_TRANSPOSITION = (
    "concat(left({0}, i - 1), reverse(substr({0}, i, 2)), substr({0}, i + 2))"
)


def search(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per request with the best-matching place and match type, or nulls if nothing matches.

    `match` is `exact` if the query equals the name, `phrase` if it contains the name ignoring accents, spacing
    and punctuation, and `misspelt` if one edit is needed. A correctly spelled name outranks a fuzzy match on
    other words in the query. Otherwise the match covering most of the query ranks highest. Ties are broken by
    the number of exact-name requests for the place, then by its importance.

    Words common to many distinct queries, such as "weather", are down-weighted. Fuzzy matches without a
    positive score, such as those on two-letter names, are discarded.
    """
    normalized_requests = requests.withColumn("name", normalize_name("city_text"))
    query_counts = materialize(
        normalized_requests.groupBy("name").agg(count("*").alias("times_asked"))
    )
    gazetteer = (
        build_gazetteer(places)
        .withColumn("place_name", trim_name("city"))
        .join(query_counts, "name", "left")
    )
    gazetteer = materialize(gazetteer.withColumn("words", normalized_words("name")))

    exact_matches = gazetteer.filter("times_asked > 0").select(
        "name", *_PLACE_COLUMNS, lit("exact").alias("match")
    )
    inexact_matches = _find_best_matches(
        query_counts.join(gazetteer, "name", "left_anti"), gazetteer
    )
    results = LookupTable(exact_matches.unionByName(inexact_matches), ["name"]).attach(
        normalized_requests
    )
    return results.select("request_id", "city_text", *_PLACE_COLUMNS, "match")


def _match_priority() -> list[Column]:
    return [col("times_asked"), *place_priority()]


def _generate_edit_variants(column: str, *edit_templates: str) -> Column:
    """Return an array of variants with each edit applied at each position, including one past the last character."""
    variants_sql = ", ".join(template.format(column) for template in edit_templates)
    return expr(
        f"flatten(transform(sequence(1, length({column}) + 1), i -> array({variants_sql})))"
    )


def _extract_candidate_phrases(queries: DataFrame, place_names: DataFrame) -> DataFrame:
    """Return distinct (name, phrase) pairs per query, excluding phrases whose length cannot match any place name."""
    max_words, name_lengths = place_names.agg(
        F.max(size("words")), collect_set(F.length("letters"))
    ).first()
    valid_lengths = sorted(
        {length + delta for length in name_lengths for delta in (-1, 0, 1)}
    )
    # Allow one more word than the longest name to tolerate an extra space.
    ngrams_sql = f"transform(sequence(1, {(max_words or 0) + 1}), n -> array_join(slice(words, start + 1, n), ''))"
    phrases = expr(
        f"array_distinct(flatten(transform(words, (word, start) -> {ngrams_sql})))"
    )
    return (
        queries.select("name", normalized_words("name").alias("words"))
        .select("name", explode(phrases).alias("phrase"))
        .filter(F.length("phrase").isin(valid_lengths))
    )


def _find_best_matches(queries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    place_names = gazetteer.withColumn("letters", array_join("words", "")).filter(
        "letters != ''"
    )
    phrases = materialize(_extract_candidate_phrases(queries, place_names))

    name_variants = array_append(
        _generate_edit_variants("letters", _WILDCARD_SUBSTITUTION), col("letters")
    )
    patterns = place_names.select(
        explode(name_variants).alias("pattern"),
        "letters",
        "times_asked",
        "importance",
        *_PLACE_COLUMNS,
    )
    phrase_variants = _generate_edit_variants(
        "phrase",
        _WILDCARD_SUBSTITUTION,
        _WILDCARD_INSERTION,
        _CHAR_DELETION,
        _CHAR_TRANSPOSITION,
    )
    base_score = least(F.length("phrase"), F.length("letters")) - TYPO_PENALTY * col(
        "slipped"
    ).cast("int")
    # Deduct one point per doubling of the queries containing a phrase, relative to exact requests for the place.
    frequency_penalty = greatest(
        log2(col("n_texts") / (zeroifnull("times_asked") + 1)), lit(0)
    )
    scored_matches = (
        phrases.groupBy("phrase")
        .agg(count("*").alias("n_texts"))
        .withColumn("pattern", explode(array_union(phrase_variants, array("phrase"))))
        .join(keep_last_per_key(patterns, ["pattern"], _match_priority()), "pattern")
        .withColumn("slipped", col("phrase") != col("letters"))
        .withColumn("score", base_score - floor(frequency_penalty))
        .filter("score > 0 OR NOT slipped")
        .drop("pattern", "letters", "n_texts")
    )
    ranking = ["score", *_match_priority()]
    phrase_lookup = LookupTable(
        keep_last_per_key(scored_matches, ["phrase"], [~col("slipped"), *ranking]),
        ["phrase"],
    )
    candidates = materialize(phrase_lookup.attach(phrases, how="inner"))

    # A phrase that loses at least half its score to the frequency penalty excludes no others, even if it is a place name.
    confident_matches = keep_last_per_key(
        candidates.filter("NOT slipped AND 2 * score > length(phrase)"),
        ["name"],
        ranking,
    )
    joined = candidates.join(
        confident_matches.selectExpr("name", "phrase AS certain"), "name", "left"
    )
    eligible_candidates = joined.filter("certain IS NULL OR contains(phrase, certain)")
    match_type = when(col("slipped"), "misspelt").otherwise("phrase").alias("match")
    return keep_last_per_key(eligible_candidates, ["name"], ranking).select(
        "name", *_PLACE_COLUMNS, match_type
    )
