"""Two school test datasets. All names, ids and deliberately corrupted values are synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from rollbook.sources import schemas
from tests.support import (
    class_row,
    contact,
    course,
    lesson,
    order,
    refund,
    student,
    teacher,
    tutor,
)

SOUTH_BRANCH = {"city_id": "02", "city_name": "South"}


def small_school():
    """Return a two-branch dataset small enough to verify both reports by hand."""
    dual_teacher_course = course(
        "c3", 5, "2017-03-04", class_type="2", term_id="3", tutor_id="u1"
    )
    dual_teacher_course[2] = lesson("c3", 2, "2017-03-11", tea_id="t9")
    return [
        student("s1", "2015-03-01 09:00:00", stu_real_name="Ann（1）"),
        student("s2", "2016-05-01 09:00:00", stu_real_name="Bo(2)"),
        student("s3", "2018-01-08 09:00:00", stu_real_name="Cy"),
        student("s4", "2014-01-01 09:00:00", stu_real_name="Di", is_del="1"),
        student("s1", "2017-12-31 09:00:00", stu_real_name="Ed", **SOUTH_BRANCH),
        teacher(
            "t1",
            "2014-06-01 08:00:00",
            tea_name="Kim(1)",
            tea_real_name="Lee1",
            emp_no="E2",
        ),
        teacher(
            "t2", "2016-06-01 08:00:00", tea_name="Lou", tea_real_name="Wu", emp_no="E3"
        ),
        teacher(
            "t1",
            "2017-06-01 08:00:00",
            tea_name="Max",
            tea_real_name="Ng",
            **SOUTH_BRANCH,
        ),
        tutor("u1", "2014-06-01 17:00:00", tutor_real_name="Noa（3）", emp_no="E1"),
        *course("c1", 4, "2016-09-03"),
        *course("c2", 3, "2018-01-01", class_type="1", term_id="2", tea_id="t2"),
        *dual_teacher_course,
        *course("c4", 2, "2018-02-03", class_type="1", term_id="4", tea_id="t2"),
        *course("c1", 2, "2018-01-06", **SOUTH_BRANCH),
        order("s1", "c1", 4, "2016-08-01 12:00:00"),
        order("s1", "c2", 3, "2017-12-01 12:00:00"),
        order("s2", "c4", 2, "2018-01-20 12:00:00"),
        order("s3", "c2", 2, "2018-01-08 12:00:00", pay_flag="0"),
        order("s4", "c1", 2, "2016-09-15 12:00:00"),
        order("s4", "c3", 2, "2017-03-22 12:00:00"),
        order("s1", "c1", 2, "2018-01-02 12:00:00", **SOUTH_BRANCH),
        refund("s2", "c3", 4, 2, "2017-03-20 12:00:00"),
        refund("s1", "c3", 5, 5, "2017-02-20 12:00:00", ret_cla_type="1"),
    ]


_DIRTY_DATES = [
    *(
        None,
        "",
        "0000-00-00",
        "0000-01-01",
        "2017-02-30",
        "2017/03/04",
        "2017-3-4",
        "2016-05-06\n",
    ),
    *(
        "２０１７-01-01",
        "2016-02-29",
        "2015-12-31",
        "2017-12-31 ",
        "2018-01-08",
        "2018-01-09",
    ),
    *("2018-01-08 ", "1969-12-31", "2016-12-31 09:00:00", "2018-01-01", "2018-01-02"),
]
_DIRTY_TIMES = [
    *_DIRTY_DATES,
    *(
        "0000-00-00 00:00:00",
        "2017/03/04 10:00:00",
        "2016-05-06 24:00:00",
        "2016-05-06 23:59:60",
    ),
    *(
        "2016-05-06T10:00:00",
        "2016-05-06 10:00:00.0",
        "2018-01-08 23:59:59",
        "2018-01-09 00:00:00",
    ),
    *(
        "2017-03-12 01:45:00",
        "2017-03-12 02:15:00",
        "2017-03-12 02:45:01",
        "1969-12-31 23:59:59",
    ),
]
_DIRTY_CODES = [None, "", "0", "1", "2", "01", "4 ", "8"]
_DIRTY_NAMES = [
    None,
    "",
    "12",
    "澜",
    "澜%_，３",
    "ANN (2)",
    "a\tn　n",
    "Éva",
    'x"\\\n🌱',
]
_DIRTY_NAMES.append("长" * 2100)
_DIRTY_IDS = [None, "", "nobody", " 1"]
_DIRTY_COUNTS = [None, -1, 0, 1, 2, 50]
_DIRTY_VALUES = {
    "create_time reg_time refund_time": _DIRTY_TIMES,
    "cla_s_date cuc_date": _DIRTY_DATES,
    "cuc_s_time": [None, "", "9:00", "24:00", "23:30", "00:10", "09:00:00"],
    "is_del is_lvl_can is_cla_clo pay_flag ret_cla_type class_type term_id": _DIRTY_CODES,
    "tea_state is_freeze emp_no": _DIRTY_CODES,
    "city_name stu_real_name tea_name tea_real_name tutor_real_name": _DIRTY_NAMES,
    "venue_name subj_name lvl_name": _DIRTY_NAMES,
    "stu_id cla_id cur_cla_id rc_cla_id tea_id tutor_id venue_id subj_id lvl_id": _DIRTY_IDS,
    "reg_cuc_cnt ret_cuc_cnt total_cuc_cnt cuc_no": _DIRTY_COUNTS,
}
_DIRTY_VALUES_BY_COLUMN = {
    column: values
    for columns, values in _DIRTY_VALUES.items()
    for column in columns.split()
}


def messy_school(seed):
    """Generate a dense dataset where any row may be duplicated and almost any value corrupted."""
    rng = Random(seed)

    def corrupt_row(table, row, rate):
        columns = [
            name
            for name in row
            if name in _DIRTY_VALUES_BY_COLUMN and name != schemas.ID_COLUMNS.get(table)
        ]
        return table, row | {
            c: rng.choice(_DIRTY_VALUES_BY_COLUMN[c])
            for c in columns
            if rng.random() < rate
        }

    rows = []
    # Branches '1' and '12' cause report id collisions; the others are directory name edge cases.
    for city_id in ("1", "12", "", "0 /%="):
        for table, row in _generate_clean_branch(rng):
            rows.append(corrupt_row(table, row | {"city_id": city_id}, 0.05))
            while rng.random() < 0.15:
                rows.append(corrupt_row(*rows[-1], rng.choice([0, 0.15])))
    rng.shuffle(rows)
    for row in [
        row for table, row in rows if table in (schemas.STUDENTS, schemas.REFUNDS)
    ]:
        contact_fields = rng.choice(_DIRTY_DATES), rng.choice(_DIRTY_NAMES)
        rows.append(contact(row["stu_id"], *contact_fields, city_id=row["city_id"]))
    return rows


def _generate_clean_branch(rng):
    # The last two ids sort differently by code point and by UTF-16 code unit.
    students = [*map(str, range(1, 31)), "", "～", "𠀀"]
    teachers = ["1", "21", "t3", "t4", ""]
    tutors = ["u1", "u2", "t3"]

    def random_timestamp(day):
        start = datetime(day.year, day.month, day.day, 9)
        return str(start + timedelta(minutes=rng.choice([0, 0, 10, 30, 61, 90, 600])))

    def random_create_time():
        return random_timestamp(date(rng.randint(2014, 2016), 1, rng.randint(1, 2)))

    for stu_id in students:
        name = rng.choice(["Ann", "ann2", "澜（1）", "Bo"])
        yield student(stu_id, random_create_time(), stu_real_name=name)
    for tea_id in teachers:
        yield teacher(
            tea_id,
            random_create_time(),
            tea_real_name=f"Lee({tea_id})",
            emp_no=rng.choice("12"),
        )
    for tutor_id in tutors:
        yield tutor(
            tutor_id,
            random_create_time(),
            tutor_real_name="Noa 2",
            emp_no=rng.choice("12"),
        )

    cohorts = [rng.sample(students, 6) for _ in range(5)]
    for cla_id in [*map(str, range(1, 20)), ""]:
        start = date(2015, 10, 3) + timedelta(days=90 * rng.randint(0, 10))
        planned_lessons = rng.randint(1, 14)
        lead_teacher = rng.choice(teachers)
        cohort_index = rng.randrange(5)
        class_fields = {
            "tea_id": lead_teacher,
            "tutor_id": rng.choice(tutors),
            "subj_id": f"S{cohort_index % 3}",
        }
        yield class_row(
            cla_id,
            planned_lessons,
            str(start),
            class_type=rng.choice("1244"),
            **class_fields,
        )
        if rng.random() < 0.15:
            later_start = str(start + timedelta(days=30))
            yield class_row(
                cla_id,
                planned_lessons + 2,
                later_start,
                class_type=rng.choice("124"),
                **class_fields,
            )
        for lesson_no in range(1, planned_lessons + 1):
            day = start + timedelta(weeks=lesson_no - 1 + rng.choice([0, 0, 0, 0, 2]))
            lesson_teacher = rng.choice([lead_teacher, lead_teacher, *teachers[:1]])
            start_time = rng.choice(["09:00", "11:35", "11:36"])
            yield lesson(
                cla_id,
                lesson_no,
                str(day),
                tea_id=lesson_teacher,
                cuc_s_time=start_time,
            )
        for stu_id in rng.sample(cohorts[cohort_index], 4) + rng.sample(students, 2):
            purchased_lessons = rng.choice(
                [planned_lessons, planned_lessons, rng.randint(1, planned_lessons)]
            )
            yield order(
                stu_id,
                cla_id,
                purchased_lessons,
                random_timestamp(start - timedelta(days=10)),
            )
            if rng.random() < 0.25:
                refund_date = start + timedelta(
                    days=rng.choice([-11, -10, 20, 170, 171])
                )
                yield refund(
                    stu_id,
                    cla_id,
                    purchased_lessons,
                    rng.randint(1, purchased_lessons),
                    random_timestamp(refund_date),
                )
