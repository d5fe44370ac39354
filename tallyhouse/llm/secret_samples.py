"""Synthetic random keys and word-based identifiers for training the secret scanner when no labelled data exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallyhouse.llm.support.execution import sanitize_text
from tallyhouse.llm.support.samples import sample_by_hash

# Common words in identifiers, paths and URLs, independent of the corpus domain.
PROGRAMMING_WORDS = """
    abstract access account action adapter address admin api application archive array async attribute authentication
    backup base batch block blog bucket buffer build button cache callback category check child class client cluster
    column command common component config connection container content context controller copy create current custom
    data debug default delete deploy dialog directory display docs download dynamic edit element email engine error
    event example exception execute export factory field file filter format frame function get global graph group
    handler header helper history http image import index info input install instance interface item java job json
    key label layout length library link list load local log main manager mapping max memory message method model
    module name network new news node number object offset option output package page parser path plugin policy
    process product project property provider proxy public query queue read release remove request resource response
    result review schema screen search security server service session settings size source static status storage
    stream string style support switch system table task test text thread timeout type update user util value
    version view widget window with worker write year zone
""".split()

_WORDS_PER_IDENTIFIER = 4
# Characters that are commonly repeated in separator lines or masked values.
_FILLERS = "-_=+/xX0"


def generate_labelled_strings(
    docs: DataFrame, max_docs: int = 200, num_synthetic: int = 2_000
) -> DataFrame:
    """Generate deterministic (value, is_secret) rows for `train_randomness_model`.

    The secrets are `num_synthetic` hashes, each in several common key encodings. The identifiers join words using
    common naming conventions. They are built from `num_synthetic` phrases drawn from `PROGRAMMING_WORDS`, plus phrases
    from at most `max_docs` rows of `docs` (doc_id, text), so that long words in the corpus's languages are not flagged.
    """
    seeds_df = docs.sparkSession.range(num_synthetic)
    keys_df = seeds_df.select(
        explode(_format_key_variants(sha2(col("id").cast("string"), 512))).alias(
            "value"
        )
    )

    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    word_indices = (
        pmod(F.hash("id", lit(n)), lit(len(PROGRAMMING_WORDS)))
        for n in range(_WORDS_PER_IDENTIFIER)
    )
    phrases_df = seeds_df.select(
        array(*(vocabulary[index] for index in word_indices)).alias("words")
    ).union(_sample_corpus_phrases(docs, max_docs, num_synthetic))
    identifiers_df = phrases_df.select(
        explode(_format_identifier_variants(col("words"))).alias("value")
    )
    return keys_df.withColumn("is_secret", lit(True)).union(
        identifiers_df.withColumn("is_secret", lit(False))
    )


def _sample_corpus_phrases(docs: DataFrame, max_docs: int, limit: int) -> DataFrame:
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    sample_df = sample_by_hash(texts_df, col("doc_id"), docs.count(), max_docs)
    phrase_regex = (
        rf"(?<!\S)[a-z]{{2,}}( [a-z]{{2,}}){{{_WORDS_PER_IDENTIFIER - 1}}}(?!\S)"
    )
    phrases_df = sample_df.select(
        explode(regexp_extract_all("text", lit(phrase_regex), 0)).alias("phrase")
    )
    return (
        phrases_df.distinct()
        .orderBy(xxhash64("phrase"))
        .limit(limit)
        .select(split("phrase", " ").alias("words"))
    )


def _format_key_variants(digest: Column) -> Column:
    base64 = substring(F.base64(unhex(digest)), 1, 72)
    alphanumeric = translate(base64, "+/", "")
    return array(
        substring(digest, 1, 48),
        upper(substring(digest, 49, 48)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(substring(alphanumeric, 1, 32)),
        lower(substring(alphanumeric, 33, 32)),
    )


def _format_identifier_variants(words: Column) -> Column:
    capitalised = transform(words, lambda word: initcap(word))
    digits = pmod(xxhash64(words), lit(10**16)).cast("string")
    return array(
        array_join(words, ""),
        array_join(words, "_"),
        array_join(words, "/"),
        array_join(capitalised, ""),
        array_join(capitalised, "-"),
        upper(array_join(words, "")),
        upper(array_join(words, "_")),
        concat(
            words[0],
            array_join(F.slice(capitalised, 2, _WORDS_PER_IDENTIFIER), ""),
            right(digits, lit(2)),
        ),
        concat_ws("-", substring(digits, 1, 4), substring(digits, 5, 2), words),
        concat(digits, reverse(digits)),
        repeat(
            substring(lit(_FILLERS), pmod(F.hash(words), lit(len(_FILLERS))) + 1, 1), 8
        ),
    )
