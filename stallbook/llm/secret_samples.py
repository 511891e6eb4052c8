"""Synthetic training data for the secret scanner, for users without their own labelled strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from stallbook.llm.corpus import select_document_texts

# Words that are common in the names of variables, settings and files.
CODE_WORDS = """
    access account action add address admin api app application array async attribute auth background backup base
    batch body buffer build button cache callback change channel check child class client cluster code column
    command common component config connection container content context controller count create current custom data
    database date debug default delete description device dialog directory display document download element email
    enable entry environment error event example exception export factory field file filter find folder form format
    function get global group handler header helper host http image import index info input instance interface item
    job json key label language layout length level library link list listener load local location lock logger
    manager mapping max message method model module name network next node number object option order output package
    page parameter parent parser password path payment placeholder plugin policy port process product project
    property provider public query queue read record request resource response result role router row schema search
    secret security server service session set settings size source start state static status storage stream string
    system table target task template test text thread time timeout token type update url user utils validate value
    version view widget window worker write your
""".split()

_THREE_WORDS_PATTERN = "(?:[a-z]{2,24}+[^a-z]*+){3}"

# Three words plus separators rarely exceed this size, so the sampling fraction based on it yields enough candidates.
_BYTES_PER_IDENTIFIER = 40


def build_training_strings(
    docs: DataFrame, generated: int = 20_000, max_training_rows: int = 100_000
) -> DataFrame:
    """Build a deterministic `text, is_random` training set of identifiers and random keys.

    Any three consecutive words in a text can form an identifier, so the identifier model covers the corpus's
    languages. At most `max_training_rows` of these are sampled uniformly by a hash of their position. The result
    also includes `generated` identifiers built from CODE_WORDS and as many random keys in common encodings.
    """
    seeds = docs.sparkSession.range(generated)
    texts = select_document_texts(docs)
    code_words = array(
        *(
            _pick(lit(CODE_WORDS), xxhash64("id", lit(position)))
            for position in range(3)
        )
    )
    sample_fraction = (
        max_training_rows
        * _BYTES_PER_IDENTIFIER
        / (texts.agg(F.sum(octet_length("text"))).first()[0] or 1)
    )
    trigrams = texts.select(
        "doc_id",
        posexplode(
            regexp_extract_all(lower("text"), lit(_THREE_WORDS_PATTERN), lit(0))
        ),
    )
    hashed_trigrams = trigrams.withColumn(
        "lot", shiftrightunsigned(xxhash64("doc_id", "pos"), 11) / 2.0**53
    )
    sampled = (
        hashed_trigrams.filter(col("lot") < sample_fraction)
        .orderBy("lot")
        .limit(max_training_rows)
    )
    words = sampled.select(
        regexp_extract_all("col", lit("[a-z]+"), lit(0)).alias("words")
    )
    words = words.union(seeds.select(code_words))

    identifiers = words.select(
        _generate_identifier(col("words")).alias("text"), lit(False).alias("is_random")
    )
    return identifiers.union(seeds.select(_generate_random_key(col("id")), lit(True)))


def _generate_identifier(words: Column) -> Column:
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = [
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        concat(lower(left(pascal_case, lit(1))), substr(pascal_case, lit(2))),
    ]
    suffix_number = pmod(F.hash(words), lit(30_000))
    suffix = when(
        suffix_number < 2100,
        concat(
            _pick(lit(["", "_", "-v"]), suffix_number), suffix_number.cast("string")
        ),
    )
    return concat_ws("", _pick(array(*styles), xxhash64(words)), suffix)


def _generate_random_key(seed: Column) -> Column:
    hexadecimal = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(hexadecimal))
    alphanumeric = translate(base64, "+/=", "")
    encodings = [
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    return _pick(array(left(hexadecimal, lit(32)), *encodings), seed)


def _pick(options: Column, index: Column) -> Column:
    return get(options, pmod(index, size(options)).cast("int"))
