from __future__ import annotations

import pytest

from reloadable.llm.language_id import fit_language_model
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    add_conflicting_columns,
)
from tests.support import bag

PAGES_SCHEMA = "id STRING, text STRING, url STRING, declared STRING"

# Two synthetic languages whose only shared word is "tata".
GERMAN = TextGenerator(1, "sch ung keit ber ich")
FRENCH = TextGenerator(2, "eau oi qué ou vo")
AMBIGUOUS = "tata"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{GERMAN.text(40)} {AMBIGUOUS}", "de") for _ in range(30)]
    rows += [(f"{FRENCH.text(52)} {AMBIGUOUS}", "fr") for _ in range(30)]
    rows += [(None, "de"), ("zzz", None), ("zzz", "")]
    return fit_language_model(
        add_conflicting_columns(spark.createDataFrame(rows, "text STRING, lang STRING"))
    )


def identify(spark, model, rows) -> dict:
    return collect_by_id(
        model.identify(
            add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
        ),
        "id",
    )


def make_pages(
    generator: TextGenerator,
    count: int,
    url: str | None,
    declared_lang: str | None = None,
) -> list[tuple]:
    return [(None, generator.text(30), url, declared_lang) for _ in range(count)]


def test_each_url_or_markup_signal_resolves_ambiguous_text(spark, model):
    rows = make_pages(GERMAN, 30, "http://a.site.test/") + make_pages(
        FRENCH, 30, "https://b.site.test/x"
    )
    rows += make_pages(GERMAN, 30, "www.one.co.uk") + make_pages(
        FRENCH, 30, "www.two.co.uk"
    )
    cases = {
        "de host": ("HTTP://me@A.site.test:80/p", None),
        "fr host": ("b.site.test", None),
        "de domain": ("http://new.one.co.uk", None),
        "fr domain": ("http://new.two.co.uk", None),
        "de suffix": ("http://new.at/", None),
        "fr suffix": ("http://new.fr/", None),
        "de markup": (None, "DE-ch"),
        "fr markup": (None, "fr"),
    }
    predictions = identify(
        spark, model, rows + [(name, AMBIGUOUS, *cases[name]) for name in cases]
    )
    assert {name: predictions[name].language for name in cases} == {
        name: name[:2] for name in cases
    }


def test_unambiguous_text_overrides_metadata_and_unreliable_markup_is_discounted(
    spark, model
):
    rows = make_pages(GERMAN, 100, None, "fr") + make_pages(FRENCH, 100, "x.fr", "xx")
    rows += [
        ("clear", GERMAN.text(20), "x.fr", "xx"),
        ("template", AMBIGUOUS, None, "fr"),
    ]
    predictions = identify(spark, model, rows)
    assert (predictions["clear"].language, predictions["template"].language) == (
        "de",
        "de",
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{GERMAN.text(200)} {FRENCH.text(100_000)}"
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 + 3",
        "foreign": "совсем другой язык",
        "long": long_text,
    }
    rows = [(name, text, None, None) for name, text in texts.items()] + make_pages(
        GERMAN, 1, ""
    ) * 2
    predictions_df = model.identify(spark.createDataFrame(rows, PAGES_SCHEMA))
    expected = [(name, "fr" if name == "long" else "und") for name in texts] + [
        (None, "de")
    ] * 2
    assert bag(predictions_df.select("id", "language")) == bag(expected)
    assert predictions_df.where("probability BETWEEN 0.9 AND 1").count() == len(rows)
    assert model.identify(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


def test_filter_keeps_only_rows_in_requested_languages(spark, model):
    german, french = GERMAN.text(20), FRENCH.text(20)
    accepted_rows = [
        (1, german, None, None, None),
        (1, german, None, None, None),
        (None, german, "fr", "a", 1),
    ]
    rejected_rows = [
        (1, french, "de", None, None),
        (None, None, "de", "a", 1),
        (2, "...", "de", "a", 3),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(accepted_rows + rejected_rows, DOCUMENTS_SCHEMA)
    )
    expected_df = add_conflicting_columns(
        spark.createDataFrame(accepted_rows, DOCUMENTS_SCHEMA)
    )
    assert bag(model.keep_identified(docs, wanted=["de"])) == bag(expected_df)


def test_identifies_and_retains_many_languages(spark):
    # Synthetic languages with disjoint four-letter alphabets.
    alphabets = [
        " ".join(chr(0x4E00 + 4 * n + i) for i in range(4)) for n in range(140)
    ]
    rows = [
        (n, TextGenerator(n, alphabet).text(60), f"x{n:03}", None, None)
        for n, alphabet in enumerate(alphabets)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    model = fit_language_model(docs)
    predictions = identify(
        spark, model, [(lang, text, None, None) for _, text, lang, *_ in rows]
    )
    assert [predictions[row[2]].language for row in rows] == [row[2] for row in rows]
    assert model.keep_identified(docs).count() == len(rows)


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = spark.createDataFrame(
        [(1, "abc", None, "a", 3), (2, "123", None, "a", 3)], DOCUMENTS_SCHEMA
    )
    assert [
        row.doc_id for row in fit_language_model(docs).keep_identified(docs).collect()
    ] == [1]
