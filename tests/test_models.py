"""Evaluate models on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, log1p

from rollbook import Warehouse
from rollbook.catalogue import QUERIES
from rollbook.models.churn import refund_risk_model, student_return_model
from rollbook.models.clusters import student_clusters
from rollbook.models.demand import (
    fit_damping,
    lesson_demand_forecast,
    forecast_monthly_factors,
)
from rollbook.models.linking import cross_branch_student_linking
from rollbook.models.recommendations import subject_recommendations
from rollbook.sources.schemas import ALL_SCHEMAS, ENROLMENTS, LESSONS, REFUNDS
from tests.support import (
    run_sql,
    connect_duckdb,
    contact,
    course,
    order,
    rows_of,
    student,
)

MODELS = [name for name, query in QUERIES.items() if ".models." in query.__module__]


def area_under_curve(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def collect_scores(df, *sort_columns):
    return df.toPandas().sort_values(list(sort_columns), ignore_index=True)


def warehouse_before_2017(spark, source):
    warehouse = Warehouse.from_folder(spark, source)
    return warehouse.with_tables(
        {LESSONS: warehouse[LESSONS].where("cuc_date < '2017'")}
    )


def test_refund_risk_ranks_holdout_enrolments_without_leakage(spark, sample):
    result = refund_risk_model(spark, sample)
    scores = collect_scores(result, "city_id", "stu_id", "cla_id")
    assert area_under_curve(scores.refunded, scores.risk) >= 0.6
    assert 0.5 <= scores.risk.mean() / scores.refunded.mean() <= 2

    warehouse = Warehouse.from_folder(spark, sample)
    scored_df = result.withColumnRenamed("cla_id", "rc_cla_id")
    masked_tables = {
        ENROLMENTS: warehouse[ENROLMENTS].withColumn("pay_flag", lit("0")),
        REFUNDS: warehouse[REFUNDS].join(
            scored_df, ["city_id", "stu_id", "rc_cla_id"], "left_anti"
        ),
    }
    masked_result = refund_risk_model(spark, warehouse.with_tables(masked_tables))
    assert np.allclose(
        collect_scores(masked_result, "city_id", "stu_id", "cla_id").risk, scores.risk
    )


def test_refund_risk_scores_exactly_the_holdout_enrolments(spark, messy):
    expected_sql = r"""
        WITH classes AS (
            SELECT city_id, cla_id FROM (${started_classes})
            WHERE regexp_full_match(cla_s_date, '\d{4}-\d\d-\d\d')
                AND try_cast(cla_s_date AS DATE) >= DATE '0001-01-01'
            GROUP BY ALL HAVING min(cla_s_date) >= '2017'
        )
        SELECT DISTINCT city_id, stu_id, cla_id, kind IS NOT NULL
        FROM (SELECT *, cur_cla_id AS cla_id FROM dw_regist WHERE stu_id IS NOT NULL)
        JOIN classes USING (city_id, cla_id)
        LEFT JOIN (FROM (${bookings}) WHERE kind = 'refund') USING (city_id, stu_id, cla_id)"""
    assert rows_of(refund_risk_model(spark, messy).drop("risk")) == sorted(
        run_sql(messy, expected_sql)
    )


def test_return_model_ranks_students_without_leakage(spark, sample):
    result = student_return_model(spark, sample)
    scores = collect_scores(result, "city_id", "stu_id")
    assert area_under_curve(scores.came_back, scores.return_chance) >= 0.8
    assert abs(scores.return_chance.mean() - scores.came_back.mean()) <= 0.1
    expected_sql = """
        SELECT city_id, stu_id, count(*) FILTER (year(lesson_day) = 2016) AS lessons,
            bool_or(year(lesson_day) = 2017)
        FROM (${dated_lessons}) GROUP BY ALL HAVING lessons > 0"""
    assert rows_of(result.drop("return_chance")) == sorted(
        run_sql(sample, expected_sql)
    )

    masked_scores = collect_scores(
        student_return_model(spark, warehouse_before_2017(spark, sample)),
        "city_id",
        "stu_id",
    )
    assert np.allclose(masked_scores.return_chance, scores.return_chance)


def test_clusters_are_compact_and_converged(spark, sample):
    result = student_clusters(spark, sample)
    features_sql = """
        SELECT city_id, stu_id, count(*), count(DISTINCT subj_id),
            count(*) FILTER (class_type = '1') / count(*),
            count(*) FILTER (class_type = '2') / count(*)
        FROM (${student_lessons}) WHERE stu_id IS NOT NULL GROUP BY ALL"""
    assert rows_of(result.drop("cluster_no")) == sorted(run_sql(sample, features_sql))

    students = result.withColumn("lessons", log1p("lessons")).toPandas()
    features = students[["lessons", "subjects", "online_share", "dual_share"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(students.cluster_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[students.index, students.cluster_no].sum()
        <= 0.4 * features.size
    )
    assert (squared_distances.argmin(axis=1) == students.cluster_no).mean() >= 0.98


def collect_student_subjects(spark, source):
    """Return each student's pre-2017 subjects, subjects started later and ranked recommendations."""
    subjects_sql = """
        SELECT (city_id, stu_id), subj_id, year(min(lesson_day)) < 2017
        FROM (${dated_lessons}) WHERE subj_id IS NOT NULL GROUP BY ALL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for student_key, subj_id, is_past in run_sql(source, subjects_sql):
        (history if is_past else holdout)[student_key].add(subj_id)
    for *student_key, rank, subj_id in rows_of(subject_recommendations(spark, source)):
        recommended[tuple(student_key)][subj_id] = rank
    return history, holdout, recommended


def hit_rate(recommended, holdout):
    return np.mean(
        [
            not holdout[key].isdisjoint(recommended[key])
            for key in recommended
            if holdout[key]
        ]
    )


def test_recommendations_exclude_past_subjects_and_meet_minimum_hit_rate(spark, sample):
    history, holdout, recommended = collect_student_subjects(spark, sample)
    assert recommended.keys() == history.keys()
    for student_key, ranks in recommended.items():
        assert list(ranks.values()) == [1, 2, 3] and history[student_key].isdisjoint(
            ranks
        )
    assert hit_rate(recommended, holdout) >= 0.45


def test_recommendations_beat_popularity_baseline_on_large_dataset(spark, sample):
    history, holdout, recommended = collect_student_subjects(
        spark, sample.with_name("sf0.1")
    )
    student_counts = Counter(
        subject for subjects in history.values() for subject in subjects
    )
    ranking = sorted(
        student_counts, key=lambda subject: (-student_counts[subject], subject)
    )
    baseline = {
        key: [s for s in ranking if s not in history[key]][:3] for key in history
    }
    assert hit_rate(recommended, holdout) > hit_rate(baseline, holdout)


def test_related_subjects_rank_above_popular_subjects(spark, school):
    rosters = {"maths": "abcd", "chess": "efg", "art": "xy", "music": "x"}
    classes = [
        row for subject in rosters for row in course(subject, 1, subj_id=subject)
    ]
    orders = [
        order(stu_id, subject, 1) for subject in rosters for stu_id in rosters[subject]
    ]
    recommended = subject_recommendations(spark, school(*classes, *orders)).where(
        "stu_id >= 'x'"
    )
    assert rows_of(recommended, "stu_id", "place", "subj_id") == [
        *(("x", 1, "maths"), ("x", 2, "chess")),
        *(("y", 1, "music"), ("y", 2, "maths"), ("y", 3, "chess")),
    ]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    result = lesson_demand_forecast(spark, sample)
    months = collect_scores(result, "city_id", "lesson_month")
    errors = months[["forecast_lessons", "last_year_lessons"]].sub(
        months.actual_lessons, axis=0
    )
    assert errors.forecast_lessons.abs().sum() < errors.last_year_lessons.abs().sum()
    expected_sql = """
        SELECT city_id, printf('2017-%02d', n) AS period,
            count(*) FILTER (left(class_time, 7) = printf('2017-%02d', n)),
            count(*) FILTER (left(class_time, 7) = printf('2016-%02d', n))
        FROM (${dated_lessons}), range(1, 13) AS months(n) WHERE class_type <> '1'
        GROUP BY ALL HAVING min(class_time) < '2017'"""
    assert rows_of(result.drop("forecast_lessons")) == sorted(
        run_sql(sample, expected_sql)
    )

    masked_result = lesson_demand_forecast(spark, warehouse_before_2017(spark, sample))
    forecast_columns = ("city_id", "lesson_month", "forecast_lessons")
    assert rows_of(masked_result, *forecast_columns) == rows_of(
        result, *forecast_columns
    )


@pytest.mark.parametrize("years", [1, 2, 3, 6])
def test_flat_history_gives_a_flat_forecast(years):
    history = {year: np.full(12, 100) for year in range(2017 - years, 2017)}
    assert forecast_monthly_factors(history, 2017) == pytest.approx([1 / 12] * 12)


def test_damping_is_fitted_by_backtesting_on_prior_years():
    def make_history(*totals):
        return {2011 + n: np.full(12, total) for n, total in enumerate(totals)}

    assert fit_damping(make_history(1, 2, 3, 4, 5, 6), 2017) == 1
    assert sum(
        forecast_monthly_factors(make_history(1, 2, 3, 4, 5, 6), 2017)
    ) == pytest.approx(7 / 6)
    assert fit_damping(make_history(1, 2, 3, 3, 3, 3), 2017) == 0
    assert fit_damping(make_history(1, 2, 3, 3, 3, 3, 99), 2017) == 0


def make_account_with_lessons(name, city_id, start_date, stu_id):
    """Build rows for an account created on ``start_date`` with two weekly lessons from that date."""
    overrides = {"city_id": city_id}
    return [
        student(stu_id, f"{start_date} 08:00:00", stu_real_name=name, **overrides),
        *course(stu_id, 2, str(start_date), **overrides),
        order(stu_id, stu_id, 2, **overrides),
    ]


def test_linking_finds_synthetic_transfers_and_ignores_name_collisions(spark, school):
    # All names are synthetic, generated from random characters.
    rng = Random(0)
    chars = [chr(code) for code in range(0x4E00, 0x4E18)]
    names = iter(dict.fromkeys("".join(rng.choices(chars, k=6)) for _ in range(700)))

    def random_date():
        return date(2013, 1, 1) + timedelta(days=rng.randrange(1400))

    rows = [
        row
        for n in range(500)
        for row in make_account_with_lessons(
            next(names), "A", random_date(), f"alone{n}"
        )
    ]
    rows += [
        row
        for n in range(12)
        for row in make_account_with_lessons(
            "王", "AB"[n % 2], random_date(), f"common{n}"
        )
    ]
    scenarios = {
        **{f"mover{n}": [("A", 0), ("B", rng.randint(8, 187))] for n in range(20)},
        "twice": [("A", 0), ("B", 100), ("A", 250)],
        "same_time": [("A", 0), ("B", 3)],
        "much_later": [("A", 0), ("B", 188)],
        "same_branch": [("A", 0), ("A", 60)],
        "two_heirs": [("A", 0), ("B", 60), ("C", 62)],
        "two_origins": [("A", 0), ("B", 2), ("C", 60)],
    }
    for scenario, accounts in scenarios.items():
        name, start_date = next(names), random_date()
        for n, (city_id, days) in enumerate(accounts):
            rows += make_account_with_lessons(
                f"{name}({n})",
                city_id,
                start_date + timedelta(days=days),
                f"{scenario}.{n}",
            )

    result = cross_branch_student_linking(spark, school(*rows))
    assert result.count() == sum(table == "dw_student" for table, _ in rows)
    linked_df = result.where("person_accounts > 1")
    assert rows_of(
        linked_df, "stu_id", "person_stu_id", "move_no", "person_lessons"
    ) == sorted(
        (f"{scenario}.{n}", f"{scenario}.0", n, 2 * len(accounts))
        for scenario, accounts in scenarios.items()
        for n in range(len(accounts))
        if scenario.startswith(("mover", "twice"))
    )


def test_contacts_distinguish_transfers_from_siblings_and_name_collisions(
    spark, school
):
    # Synthetic (name, birth date, guardian, phone) values for an earlier and a later account.
    scenarios = {
        "new_phone": [
            ("Ada", "2005-01-02", "Al", 1),
            ("ada (2)", "2005/01/02", "Al", 2),
        ],
        "mistyped": [("Bea", "2006-03-04", "Bo", 3), ("Bea", "2006-03-14", "Bru", 3)],
        "twins": [("Cid", "2007-05-06", "Cy", 4), ("Cat", "2007-05-06", "Cy", 4)],
        "same_day": [("Dee", "2008-07-08", "Di", 5), ("Dee", "2008-07-08", "Dan", 6)],
        "school_phone": [
            ("Eve", "2001-01-01", "Ed", 0),
            ("Eve", "2009-09-09", "Em", 0),
        ],
    }
    rows = []
    for n in range(40):
        rows += make_account_with_lessons(
            "Eve", "A", date(2013, 1, 1) + timedelta(days=n), str(n)
        )
        rows += [contact(str(n), phone_hash=0, city_id="A")]
    for scenario, accounts in scenarios.items():
        for city_id, year, (name, *details) in zip("AB", (2013, 2016), accounts):
            rows += make_account_with_lessons(name, city_id, date(year, 3, 1), scenario)
            rows += [contact(scenario, *details, city_id=city_id)]
    later_accounts = cross_branch_student_linking(spark, school(*rows)).where(
        "city_id = 'B'"
    )
    assert dict(rows_of(later_accounts, "stu_id", "link")) == {
        **{"new_phone": "moved", "mistyped": "moved", "same_day": "ambiguous"},
        **{"twins": "first", "school_phone": "first"},
    }


def split_histories(source, folder):
    """Copy a warehouse, moving some students' latest orders to a new account in a cloned branch.

    A third of the new accounts get new phones and a tenth no contacts. Return the original keys.
    """
    connection = connect_duckdb(source)
    connection.sql(
        """
        CREATE TABLE movers AS
        SELECT city_id, stu_id, max(reg_time) AS moved, hash(stu_id, city_id) % 30 AS draw
        FROM dw_regist SEMI JOIN dw_student USING (city_id, stu_id)
        WHERE pay_flag = '1' AND reg_time LIKE '201_-%' GROUP BY city_id, stu_id
        HAVING left(min(reg_time), 4) < left(moved, 4) ORDER BY hash(city_id, stu_id) LIMIT 300"""
    )
    new_city_id = "city_id || '+' AS city_id"
    join_clause = "t JOIN movers USING (city_id, stu_id)"
    changes_sql = {
        "dw_class": f"SELECT * REPLACE ({new_city_id}) FROM t",
        "dw_curriculum": f"SELECT * REPLACE ({new_city_id}) FROM t",
        "dw_student": f"SELECT t.* REPLACE ({new_city_id}, moved AS create_time) FROM {join_clause}",
        "dw_student_contact": f"""
            SELECT t.* REPLACE ({new_city_id}, xor(phone_hash, (draw % 3 = 0)::INT) AS phone_hash)
            FROM {join_clause} WHERE draw >= 3""",
        "dw_regist": f"""
            SELECT t.* REPLACE ({new_city_id}) FROM {join_clause} WHERE reg_time = moved
            EXCEPT ALL SELECT t.* FROM {join_clause} WHERE reg_time = moved""",
    }
    for table in ALL_SCHEMAS:
        query = f"WITH t AS (FROM {table}) FROM t UNION ALL {changes_sql.get(table, 'FROM t WHERE false')}"
        connection.sql(query).write_parquet(str(folder / f"{table}.parquet"))
    return connection.sql("SELECT city_id, stu_id FROM movers").fetchall()


def precision_and_recall(result, transfer_keys):
    """Compute precision and recall over transferred students with lessons on both accounts."""
    columns = ("city_id", "stu_id", "person_city_id", "person_stu_id")
    person_keys = {row[:2]: row[2:] for row in rows_of(result, *columns)}
    pairs = [(old, (f"{old[0]}+", old[1])) for old in transfer_keys]
    pairs = [
        (old, new) for old, new in pairs if old in person_keys and new in person_keys
    ]
    true_positives = sum(person_keys[old] == person_keys[new] for old, new in pairs)
    return true_positives / sum(
        person_keys[new] != new for _, new in pairs
    ), true_positives / len(pairs)


def test_linking_precision_and_recall_on_split_sample_histories(
    spark, sample, tmp_path
):
    transfer_keys = split_histories(sample, tmp_path)
    precision, recall = precision_and_recall(
        cross_branch_student_linking(spark, tmp_path), transfer_keys
    )
    assert precision >= 0.97 and recall >= 0.8


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_empty_and_minimal_input(spark, empty, school, name):
    assert QUERIES[name](spark, empty).collect() == []
    courses = [*course("old", 1), *course("new", 1, "2017-03-04"), *course("other", 1)]
    orders = [
        order("a", "old", 1),
        order("b", "other", 1),
        order("a", "new", 1, pay_flag="0"),
    ]
    result = QUERIES[name](spark, school(student("a"), *courses, *orders)).toPandas()
    assert len(result) > 0
    assert result.drop(columns="confidence", errors="ignore").notna().all(axis=None)
