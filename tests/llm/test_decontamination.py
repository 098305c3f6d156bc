"""Tests for benchmark decontamination. All questions are synthetic."""

from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import documents, table
from tests.support import rows_of


def make_question(
    walker="Ann", friend="Bob", again=None, first="3", second="12", unit="km"
):
    return (
        f"{walker} walks {first} {unit} to school and meets {friend}, who has already cycled "
        f"{second} {unit}. How much further than {again or walker} has {friend} travelled?"
    )


def benchmark(spark, rows=((0, make_question()),)):
    return table(spark, "item_id long, text string", rows)


def test_sample_matches_substring_search_without_python_udfs(
    spark, sample, assert_native
):
    result_df = benchmark_leaks(spark, sample)
    assert_native(result_df)
    items = [
        text for (text,) in rows_of(read_table(spark, sample, "benchmark"), "text")
    ]
    docs = rows_of(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in docs]
    assert rows_of(result_df, "doc_id", "n_items") == expected
    assert any(count for _, count in expected)


def test_reparameterised_leaks_require_consistent_substitutions(spark):
    original_params = [
        f"Some words before it. {make_question()} And after.",
        make_question().lower(),
        make_question().upper(),
        make_question().replace(" ", "\n ").replace(",", ""),
        make_question().replace("meets", "by chance runs into"),
        make_question().partition(" How")[0],
        make_question(again="Ed"),
    ]
    variant = make_question(
        "Émile", "Zoe", first="1,200.5", second="seven", unit="miles"
    )
    reparameterised = [variant, make_question(unit="m"), f"{make_question()} {variant}"]
    clean = [
        make_question("Cy", "Di", again="Ed"),
        make_question("Cy", "Cy"),
        make_question("Cy", "Di", first="4", second="9").replace("9 km", "9 kg"),
        "Ann walks 3 km to school and meets nobody at all on the way there.",
    ]
    docs_df = documents(spark, enumerate(original_params + reparameterised + clean))
    expected = [False] * len(original_params) + [True] * len(reparameterised)
    leaks_df = find_leaks(docs_df, benchmark(spark))
    assert rows_of(leaks_df, "doc_id", "reparameterised") == list(enumerate(expected))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    short_item = "who painted these blue horses"
    slots_only = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
    items = [
        *enumerate(
            [make_question(), None, "", short_item, slots_only, make_question(), "7"]
        )
    ]
    items += [(None, "7 " * 20)]
    texts = [
        None,
        "",
        f"{'filler ' * 200_000}{make_question()}",
        f"So {short_item}?",
        slots_only,
        "7 " * 20,
    ]
    docs_df = documents(
        spark,
        [*enumerate(texts), (3, texts[3]), (5, texts[5]), (None, make_question())],
    )
    benchmark_df = benchmark(spark, items + items[:1])
    assert rows_of(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items", "first_item_id"
    ) == [
        *((0, 0, None), (1, 0, None), (2, 2, 0)),
        *((3, 1, 3), (4, 1, 4), (5, 0, None)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and rows_of(clean_df, "doc_id") == [
        (0,),
        (1,),
        (5,),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_leaks(
            documents(spark, [(1, make_question())]), benchmark(spark, [])
        ).collect()
        == []
    )
