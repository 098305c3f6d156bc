"""Detect benchmark contamination in documents, even when numbers, names or units are changed.

Both inputs are normalised to templates: "Ann walks 3 km" and "Bob walks 12 miles" both become
``<name> walks <number> <unit>``. Sliding windows (n-grams) of the templates are joined by hash. A
candidate passage counts only if it substitutes the item's slot values consistently, which
distinguishes a re-parameterised question from a coincidental match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.corpus import (
    Folder,
    filter_documents_by_id,
    read_table,
    text_or_empty,
    select_texts,
)
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.storage.scratch import materialize

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"

# A word, a number with its separators, or a currency or percent sign. Punctuation is ignored.
TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++){0,8}|[\p{Sc}%]"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time and currency. Plurals formed with "s" also match.
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
# Units without a regular "s" plural, and abbreviations.
UNIT_SYMBOLS = (
    "inch inches foot feet percent yen yuan mm cm km ft mg kg oz lb lbs ml mph".split()
)
# Abbreviations treated as units only immediately after a number.
UNIT_LETTERS = "m g l s h min".split()
# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there i you he she it we they his her their
    what which who when where why how if then and but so in on at for to of by with from after
    before is are was were do does did can find calculate compute solve suppose given let
""".split()

# Maximum Bloom filter size in 64-bit words, regardless of benchmark size.
BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_tokens: Minimum item length. Shorter items are too generic to match and are skipped.
        min_literals: Windows with fewer literal (non-slot) tokens than this must match verbatim.
        enough_tokens: Number of matched item tokens sufficient to flag a document.
        enough_share: Fraction of matched item tokens sufficient to flag a document, as an
            alternative to ``enough_tokens``.
    """

    window: int = 8
    min_tokens: int = 4
    min_literals: int = 3
    enough_tokens: int = 13
    enough_share: float = 0.7


DEFAULT_RULES = MatchRules()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Documents are scanned once and their full text is never shuffled: a broadcast Bloom filter of
    bounded size selects candidate windows, which are then verified with an exact join. Matching
    windows with the same offset between document and item positions form a passage. A passage is
    consistent if each item value always maps to the same replacement and distinct names map to
    distinct names. In an inconsistent passage, only windows without substitutions count. Matching
    ignores punctuation, whitespace and conversion to all lowercase or all uppercase.

    Null or empty text in either input matches nothing. Duplicate rows count once, rows with a null
    id are dropped, extra columns are ignored and empty input returns no rows.

    Returns:
        One row per leak with ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens`` and
        ``reparameterised`` (whether any value was changed).
    """
    index = materialize(_index(benchmark, rules))
    widths = [width for (width,) in index.select(size("template")).distinct().collect()]
    windows = _build_windows(
        _build_templates(select_texts(documents)), lit(sorted(widths) or [rules.window])
    )
    candidates = _with_spelling_hash(_apply_bloom_filter(windows, index), rules)
    matches = skew_join(
        candidates, index.withColumnsRenamed(_ITEM_COLUMN_ALIASES), _WINDOW_KEY
    )
    covered_count = size(array_distinct(flatten(collect_set("covered"))))
    matched_tokens = col("matched_tokens")
    return (
        _aggregate_alignments(matches)
        .groupBy("doc_id", "item_id")
        .agg(
            covered_count.alias("matched_tokens"),
            F.max("item_tokens").alias("item_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(
            (matched_tokens >= rules.enough_tokens)
            | (matched_tokens >= rules.enough_share * col("item_tokens"))
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate :func:`find_leaks` results by ``doc_id``, including uncontaminated documents.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items`` (number of matched items), ``first_item_id``
        (smallest matched item id), ``n_reparameterised`` and ``matched_tokens``.
    """
    return (
        union_by_name(
            find_leaks(documents, benchmark, rules),
            select_texts(documents).select("doc_id"),
        )
        .groupBy("doc_id")
        .agg(
            (count("item_id") > 0).alias("contaminated"),
            count("item_id").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            count_if("reparameterised").alias("n_reparameterised"),
            zeroifnull(F.sum("matched_tokens")).alias("matched_tokens"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per document that contains no benchmark item, preserving all columns."""
    flags = flag_contaminated(documents, benchmark, rules)
    return filter_documents_by_id(documents, flags.filter(~col("contaminated")))


def benchmark_leaks(spark: SparkSession, source: Folder) -> DataFrame:
    """Flag whether each document contains verbatim or re-parameterised benchmark items."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


_WINDOW_KEY = ["hash", "template", "spelling"]
_ITEM_COLUMN_ALIASES = {
    "position": "item_position",
    "values": "item_values",
    "tokens": "item_tokens",
}


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its raw tokens (``words``) and normalised tokens (``canonical``)."""
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]
    slot_words = [*NUMBER_WORDS, *units, *UNIT_LETTERS]

    def normalise_token(word: Column, position: Column) -> Column:
        lower = F.lower(word)
        follows_number = get("words", position - 1).rlike(r"^\p{N}")
        return (
            # Fast path: handles most words without evaluating a regex.
            when((word >= "a") & (word < "{") & ~word.isin(slot_words), lower)
            .when(lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(units) | (lower.isin(UNIT_LETTERS) & follows_number), UNIT)
            .when(lower.isin(SENTENCE_STARTERS), lower)
            .when(word.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
            .when(word.rlike(r"^\p{N}"), NUMBER)
            .when(word.rlike(r"^[\p{Sc}%]"), UNIT)
            .otherwise(lower)
        )

    return (
        texts.withColumn("words", regexp_extract_all("text", lit(TOKEN), 0))
        .drop("text")
        .withColumn("canonical", transform("words", normalise_token))
    )


def _build_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Build all windows of each width with ``position``, ``template``, ``hash`` and ``values``."""
    max_start = size("words") - col("width") + 1
    return (
        templates.withColumn("width", explode(widths))
        .withColumn(
            "position", explode(when(max_start >= 1, sequence(lit(1), max_start)))
        )
        .withColumns(
            {
                "template": F.slice("canonical", "position", "width"),
                "values": F.slice("words", "position", "width"),
                "tokens": size("words"),
            }
        )
        .withColumn("hash", xxhash64("template"))
        .drop("words", "canonical", "width")
    )


def _index(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index each item's windows in original case and lowercase, where names are not detected."""
    text = text_or_empty("text")
    case_variants = benchmark.filter(isnotnull("item_id")).select(
        "item_id", explode(array(text, F.lower(text))).alias("text")
    )
    width = least(size("words"), lit(rules.window))
    windows = _build_windows(_build_templates(case_variants), array(width))
    return _with_spelling_hash(
        windows.filter(col("tokens") >= rules.min_tokens), rules
    ).distinct()


def _with_spelling_hash(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Lowercase ``values`` and hash them into ``spelling`` if the template has too few literals."""
    literal_count = size(
        F.filter("template", lambda token: ~token.isin(NAME, NUMBER, UNIT))
    )
    spelling_hash = xxhash64(when(literal_count < rules.min_literals, col("values")))
    lowercased = windows.withColumn(
        "values", transform("values", lambda value: F.lower(value))
    )
    return lowercased.withColumn("spelling", spelling_hash)


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter ``windows`` by a single-hash Bloom filter of ``index``; allows false positives."""
    word_index = pmod(shiftright("hash", 6), lit(BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bloom_filter = index.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    return (
        windows.select("*", word_index)
        .join(broadcast(bloom_filter), "word")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
        .select(*windows.columns)
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Compute ``covered`` positions and whether slots ``changed`` per item-document alignment."""

    def build_substitution(kind: Column, offset: Column) -> Column:
        item_value = get("item_values", offset)
        doc_value = get("values", offset)
        return struct(
            kind.alias("kind"), item_value.alias("before"), doc_value.alias("after")
        )

    def collect_distinct(arrays: Column) -> Column:
        return array_distinct(flatten(collect_list(arrays)))

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    slots = F.filter(
        transform("template", build_substitution),
        lambda s: s["kind"].isin(NAME, NUMBER, UNIT),
    )
    name_slots = F.filter("slots", lambda slot: slot["kind"] == NAME)
    is_consistent = all_distinct(col("slots.before")) & all_distinct(
        name_slots["after"]
    )
    has_substitution = exists("slots", lambda slot: slot["before"] != slot["after"])
    covered_positions = when(is_consistent, col("matched")).otherwise(col("verbatim"))
    start = col("item_position")
    positions = sequence(start, start + size("template") - 1)
    return (
        matches.groupBy("doc_id", "item_id", "item_tokens", col("position") - start)
        .agg(
            collect_distinct(slots).alias("slots"),
            collect_distinct(positions).alias("matched"),
            collect_distinct(
                when(col("values") == col("item_values"), positions)
            ).alias("verbatim"),
        )
        .withColumns(
            {"covered": covered_positions, "changed": is_consistent & has_substitution}
        )
    )
