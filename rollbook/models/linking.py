"""Probabilistic record linkage for the accounts of students who moved between branches.

The source data does not record moves. Same-name accounts in different branches are compared on
birth date, guardians and their phones, timing and course of study, and each comparison multiplies
the match odds by a likelihood ratio. A false match shows a student someone else's history, which is
worse than a missed move, so uncertain accounts are marked as ambiguous and left unlinked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    product,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from rollbook.config import DEFAULT_CONFIG, ReportConfig
from rollbook.functions.dates import day_number, parse_date_prefix
from rollbook.functions.measures import min_struct
from rollbook.functions.text import normalise_name
from rollbook.operators.graphs import find_roots
from rollbook.operators.joins import skew_join, union_by_name
from rollbook.operators.partitions import spread, estimate_partitions
from rollbook.operators.ranking import top_n_per_group
from rollbook.plans.attendance import student_attendance
from rollbook.sources.schemas import ALL_SCHEMAS, CONTACTS, STUDENT_KEY, STUDENTS
from rollbook.sources.warehouse import Source, Warehouse, open_warehouse
from rollbook.storage.scratch import materialize

# A blocking key shared by more accounts, such as the school's own phone, is too common to be useful.
MAX_ACCOUNTS_PER_BLOCK = 32

# Likelihood ratio of each comparison outcome: same student versus two students with the same name.
BIRTH_ODDS = {"same": 3000.0, "slip": 2.5, "unknown": 1.0, "other": 0.02}
FAMILY_ODDS = {"phone": 1e6, "guardian": 2000.0, "unknown": 1.0, "other": 0.1}
# The share of moving students who sign up soon after their last lesson, and odds for other timings.
SOON_SHARE = 0.4
LATER_ODDS = 1.0
OVERLAP_ODDS = 0.2
# Two students can share a name and birth date, so cap the confidence when their families differ.
MAX_CONFIDENCE_ACROSS_FAMILIES = 0.5

_COURSE_COLUMNS = ("subj_id", "lvl_id", "class_type")
_CONTINUITY_FEATURES = ("same_subject", "next_level", "same_mode")


def cross_branch_student_linking(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    within_days: int = 180,
    move_rate: float = 0.03,
    min_confidence: float = 0.9,
    min_doubt: float = 0.1,
) -> DataFrame:
    """Resolve each account with lessons to a person and aggregate their history across branches.

    A person is identified by their first account, and ``move_no`` counts the moves since then. Each
    account links to the most recent earlier candidate from :func:`score_candidate_links` that
    reaches ``min_confidence``; its ``link`` is then ``moved``. Otherwise, ``link`` is ``ambiguous``
    if the highest ``confidence`` reaches ``min_doubt``, and ``first`` if not.
    """
    warehouse = open_warehouse(spark, source)
    accounts = materialize(
        _get_accounts_with_lessons(warehouse, _load_contacts(warehouse), config)
    )
    candidates = score_candidate_links(
        accounts.dropna(subset="name"), within_days, move_rate
    )

    is_match = col("confidence") >= min_confidence
    latest_match = F.max(
        when(is_match, struct("parent_signup", "parent", "confidence"))
    )
    best_links = materialize(
        candidates.groupBy("account").agg(
            latest_match["parent"].alias("parent"),
            coalesce(latest_match["confidence"], F.max("confidence")).alias(
                "confidence"
            ),
        )
    )
    edges = best_links.filter(is_match).select(col("account").alias("node"), "parent")
    roots = edges.select(col("parent").alias("node")).subtract(edges.select("node"))
    account_roots = find_roots(union_by_name(edges, roots), scope=[]).withColumnRenamed(
        "node", "account"
    )
    account_stats = accounts.select(
        "account", "lessons", col("first.lesson_day").alias("first_day")
    )
    # Most accounts are unlinked and need no person-level aggregation.
    linked_accounts = materialize(
        account_stats.join(account_roots.drop("parent"), "account")
    )
    person_totals = linked_accounts.groupBy("root").agg(
        count("*").alias("person_accounts"),
        F.sum("lessons").alias("person_lessons"),
        F.min("first_day").alias("person_first_day"),
    )
    linked_totals = skew_join(
        linked_accounts.drop("lessons", "first_day"), person_totals, ["root"]
    )
    link_status = when(is_match, "moved").when(
        col("confidence") >= min_doubt, "ambiguous"
    )
    return (
        account_stats.join(best_links.drop("parent"), "account", "left")
        .join(linked_totals, "account", "left")
        .select(
            "account.*",
            coalesce("root", "account")["city_id"].alias("person_city_id"),
            coalesce("root", "account")["stu_id"].alias("person_stu_id"),
            zeroifnull("depth").alias("move_no"),
            link_status.otherwise("first").alias("link"),
            "confidence",
            "lessons",
            coalesce("person_accounts", lit(1)).alias("person_accounts"),
            coalesce("person_lessons", "lessons").alias("person_lessons"),
            coalesce("person_first_day", "first_day").alias("person_first_day"),
        )
    )


def score_candidate_links(
    accounts: DataFrame, within_days: int, move_rate: float
) -> DataFrame:
    """Compute the match ``confidence`` for each ``account`` and earlier candidate (``parent``).

    The prior odds weigh ``move_rate``, the assumed share of accounts that result from a move,
    against the number of same-name accounts expected by chance. A pair with no shared guardian or
    phone is normalised against the other pairs of either account, so only a clear mutual best match
    can reach high confidence.
    """
    pairs = materialize(_compare_candidate_pairs(accounts, within_days))
    signup_rates = accounts.groupBy(year("signup_day").alias("year")).agg(
        (count("*") / (datediff(F.max("signup_day"), F.min("signup_day")) + 1)).alias(
            "per_day"
        )
    )
    gap = col("gap")
    num_accounts = max(accounts.count(), 1)
    timing_odds = (
        when(gap.between(1, within_days), SOON_SHARE / (col("per_day") * within_days))
        .when(gap < 1, OVERLAP_ODDS / num_accounts)
        .otherwise(LATER_ODDS / num_accounts)
    )
    likelihood_ratio = (
        _lookup_odds("birth", BIRTH_ODDS)
        * _lookup_odds("family", FAMILY_ODDS)
        * _estimate_course_odds(pairs)
    )

    # Blocking bounds the number of pairs per account, and so the size of these window partitions.
    odds = col("odds")
    windows = (Window.partitionBy("account"), Window.partitionBy("parent"))
    total_odds = when(_is_same_family(), odds).otherwise(
        greatest(*map(F.sum(odds).over, windows))
    )
    confidence_cap = when(col("family") == "other", MAX_CONFIDENCE_ACROSS_FAMILIES)
    confidence = least(odds / (1 + total_odds), confidence_cap).alias("confidence")
    return (
        skew_join(
            skew_join(pairs, estimate_name_probabilities(pairs, accounts), ["name"]),
            signup_rates,
            ["year"],
        )
        .withColumn("odds", move_rate * timing_odds / col("chance") * likelihood_ratio)
        .select("account", "parent", "parent_signup", confidence)
    )


def estimate_name_probabilities(names: DataFrame, population: DataFrame) -> DataFrame:
    """Estimate the probability (``chance``) that a random account has each ``name``.

    Most names are too rare to count reliably, so the estimate comes from a character bigram model
    fitted to ``population``. Probabilities are floored at 1e-9.
    """

    def explode_bigrams(df: DataFrame) -> DataFrame:
        # Names contain no spaces, so a space can serve as the start and end marker.
        padded = concat(lit(" "), "name", lit(" "))
        bigrams = regexp_extract_all(padded, lit("(?s)(?=(..))."))
        return df.select("name", explode(bigrams).alias("bigram"))

    first_char_window = Window.partitionBy(substring("bigram", 1, 1))
    transition_probs = (
        explode_bigrams(population)
        .groupBy("bigram")
        .count()
        .withColumn("follows", col("count") / F.sum("count").over(first_char_window))
    )
    return (
        skew_join(
            explode_bigrams(names.select("name").distinct()),
            transition_probs,
            ["bigram"],
        )
        .groupBy("name")
        .agg(greatest(product("follows"), lit(1e-9)).alias("chance"))
    )


def _account_key() -> Column:
    return struct("city_id", "stu_id").alias("account")


def _parse_date(col_name: str) -> Column:
    return parse_date_prefix(translate(col_name, "/", "-"))


def _load_contacts(warehouse: Warehouse) -> DataFrame:
    """Load each contact's student key, ``birth_day``, ``guardian`` and ``phone``, if available."""
    empty_df = warehouse.spark.createDataFrame([], ALL_SCHEMAS[CONTACTS]).limit(0)
    return (warehouse[CONTACTS] if warehouse.has(CONTACTS) else empty_df).select(
        *STUDENT_KEY,
        _parse_date("birth_date").alias("birth_day"),
        normalise_name("guardian_name").alias("guardian"),
        col("phone_hash").alias("phone"),
    )


def _get_accounts_with_lessons(
    warehouse: Warehouse, contacts: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return the lesson count, ``first`` and ``last`` lesson and identity fields per ``account``."""
    lesson = when(isnotnull("lesson_day"), struct("lesson_day", *_COURSE_COLUMNS))
    first_last_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    attendance = student_attendance(warehouse.spark, warehouse, config)
    key_cols = list(STUDENT_KEY)

    def aggregate_by_account(df: DataFrame, *aggs: Column) -> DataFrame:
        return df.repartition(attendance.tasks, *key_cols).groupBy(*key_cols).agg(*aggs)

    lesson_stats = aggregate_by_account(
        attendance.per_booking(first=F.min(lesson), last=F.max(lesson)),
        _account_key(),
        F.sum("lessons").alias("lessons"),
        *first_last_aggs,
    )
    names = aggregate_by_account(
        warehouse[STUDENTS]
        .withColumns(
            {
                "signup_day": _parse_date("create_time"),
                "name": normalise_name("stu_real_name"),
            }
        )
        .dropna(subset=["signup_day", "name"]),
        min_struct("signup_day", "name").alias("oldest"),
    ).select(*key_cols, "oldest.*")
    families = aggregate_by_account(
        contacts.dropna(subset=key_cols),
        F.min("birth_day").alias("birth_day"),
        (count("guardian") > 0).alias("has_family"),
        collect_set("guardian").alias("guardians"),
        collect_set("phone").alias("phones"),
    )
    return (
        lesson_stats.join(names, key_cols, "left")
        .join(families, key_cols, "left")
        .drop(*key_cols)
    )


def _pair_by_blocking_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Pair each ``new`` account with each earlier ``old`` one from another branch in its block."""
    # One account over the limit is enough to detect an oversized block, so collect no more.
    return (
        top_n_per_group(df, key_cols, ["holder.account"], MAX_ACCOUNTS_PER_BLOCK + 1)
        .groupBy(*key_cols)
        .agg(collect_list("holder").alias("holders"))
        .filter(size("holders").between(2, MAX_ACCOUNTS_PER_BLOCK))
        .withColumn("new", explode("holders"))
        .select(*key_cols, "new", explode("holders").alias("old"))
        .filter(col("new.account.city_id") != col("old.account.city_id"))
        .filter(col("old.signup_day") < col("new.signup_day"))
    )


def find_candidate_pairs(accounts: DataFrame, within_days: int) -> DataFrame:
    """Find candidate ``account`` and ``parent`` pairs, flagging a shared ``phone`` or ``guardian``.

    Every blocking key except the phone includes the name. Accounts are therefore shuffled once by
    name, and the many same-name pairs whose dates rule out a move are dropped within each partition.
    """

    def blocking_key(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.cast("string").alias("value"))

    def timing_key(date_col: str, offset: int = 0) -> Column:
        return blocking_key(
            "timing", floor(day_number(date_col) / within_days) + offset
        )

    timing_keys = (
        timing_key("signup_day"),
        timing_key("last_day"),
        timing_key("last_day", offset=1),
    )
    blocking_keys = array_union(
        array(blocking_key("birth", col("birth_day")), *timing_keys),
        transform(
            coalesce("guardians", array()), lambda name: blocking_key("guardian", name)
        ),
    )
    account_cols = ("account", "signup_day", "birth_day", "last_day")
    accounts_with_last_day = accounts.withColumn("last_day", col("last.lesson_day"))
    keyed_accounts = (
        spread(
            accounts_with_last_day.select("name", "guardians", *account_cols), "name"
        )
        .select("name", struct(*account_cols).alias("holder"), inline(blocking_keys))
        .dropna(subset="value")
    )
    name_pairs = _pair_by_blocking_key(keyed_accounts, "name", "kind", "value").filter(
        (col("kind") != "timing")
        | (col("new.birth_day") == col("old.birth_day"))
        | datediff("new.signup_day", "old.last_day").between(1, within_days)
    )
    phones = accounts.select(
        struct("account", "signup_day").alias("holder"),
        explode("phones").alias("phone"),
    )
    phone_pairs = _pair_by_blocking_key(phones, "phone").withColumn(
        "kind", lit("phone")
    )
    pair_cols = (
        col("new.account").alias("account"),
        col("old.account").alias("parent"),
        "kind",
    )
    return (
        union_by_name(name_pairs.select(*pair_cols), phone_pairs.select(*pair_cols))
        .repartition(estimate_partitions(accounts), "account")
        .groupBy("account", "parent")
        .agg(
            *(
                bool_or(col("kind") == kind).alias(kind)
                for kind in ("phone", "guardian")
            )
        )
    )


def _compare_candidate_pairs(accounts: DataFrame, within_days: int) -> DataFrame:
    """Compute comparison features for each cross-branch candidate ``account`` and ``parent`` pair."""
    candidates = find_candidate_pairs(accounts, within_days)

    def get_account_details(lesson_col: str) -> DataFrame:
        details = struct("name", "signup_day", "birth_day", "has_family", lesson_col)
        return spread(accounts.select("account", details), "account")

    new, old = col("new"), col("old")
    birth_diff_days = F.abs(datediff(new.birth_day, old.birth_day))
    is_one_digit_off = (
        levenshtein(new.birth_day.cast("string"), old.birth_day.cast("string")) == 1
    )
    birth_match = when(birth_diff_days == 0, "same").when(
        (birth_diff_days <= 31) | is_one_digit_off, "slip"
    )
    family_match = when(col("phone"), "phone").when(col("guardian"), "guardian")
    level_diff = _level_number(new["first"]) - _level_number(old["last"])
    features = {
        "birth": birth_match.when(birth_diff_days > 0, "other").otherwise("unknown"),
        "family": family_match.when(new.has_family & old.has_family, "other").otherwise(
            "unknown"
        ),
        "gap": datediff(new.signup_day, old["last"].lesson_day),
        "same_subject": new["first"].subj_id == old["last"].subj_id,
        "next_level": level_diff.between(0, 1),
        "same_mode": new["first"].class_type == old["last"].class_type,
        "name": least(new["name"], old["name"]),
        "year": year(new.signup_day),
        "parent_signup": old.signup_day,
    }
    is_same_birth_date = col("birth") == "same"
    # Siblings share contacts, so names may differ only by a suffix, and only if birth dates match.
    is_prefix_match = (
        greatest(new["name"], old["name"]).startswith(col("name")) & is_same_birth_date
    )
    return (
        candidates.join(get_account_details("first").toDF("account", "new"), "account")
        .join(get_account_details("last").toDF("parent", "old"), "parent")
        .withColumns(features)
        .filter(
            (old.signup_day < new.signup_day)
            & ((new["name"] == old["name"]) | is_prefix_match)
        )
        .filter(
            _is_same_family() | is_same_birth_date | col("gap").between(1, within_days)
        )
        .select("account", "parent", *features)
    )


def _level_number(lesson: Column) -> Column:
    return regexp_substr(lesson.lvl_id, lit("[0-9]+")).try_cast("int")


def _is_same_family() -> Column:
    return col("family").isin("phone", "guardian")


def _lookup_odds(feature_col: str, odds: Mapping[str | bool, float]) -> Column:
    odds_map = create_map(*(lit(part) for entry in odds.items() for part in entry))
    return coalesce(try_element_at(odds_map, feature_col), lit(1.0))


def _estimate_course_odds(pairs: DataFrame) -> Column:
    """Estimate the combined likelihood ratio of subject, level and mode continuity from the data.

    Contact details provide the labels: pairs with the same birth date and family are matches, and
    pairs that differ in both are non-matches.
    """
    birth_match = col("birth")
    family_match = col("family")
    label = when((birth_match == "same") & _is_same_family(), True).when(
        (birth_match == "other") & (family_match == "other"), False
    )
    counts: Counter = Counter()
    for row in (
        pairs.groupBy(label.alias("one_child"), *_CONTINUITY_FEATURES).count().collect()
    ):
        for feature in _CONTINUITY_FEATURES:
            counts[feature, row.one_child, row[feature]] += row["count"]

    def likelihood(feature: str, is_match: bool, value: bool) -> float:
        total = counts[feature, is_match, True] + counts[feature, is_match, False]
        return (counts[feature, is_match, value] + 1) / (total + 2)

    odds = lit(1.0)
    for feature in _CONTINUITY_FEATURES:
        ratios = {
            value: likelihood(feature, True, value) / likelihood(feature, False, value)
            for value in (True, False)
        }
        odds *= _lookup_odds(feature, ratios)
    return odds
