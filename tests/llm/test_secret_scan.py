from __future__ import annotations

import hashlib
import math
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from reloadable.llm.kernels.format_automaton import FormatAutomaton
from reloadable.llm.queries import scan_secrets
from reloadable.llm.secret_scan import fit_scanner
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import bag

# All credentials in this module are synthetic test data; none of them is real.
RNG = random.Random(11)


def make_fake_secret(prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(RNG.choices(alphabet, k=length))


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_prefix_and_generalises_body():
    keys = [make_fake_secret("demo_", ascii_letters + digits, 24) for _ in range(400)]
    automaton = FormatAutomaton.learn(keys[:300])
    assert 6 <= len(automaton.moves) <= 12
    assert all(
        automaton.log_likelihood(key) > -24 * math.log(62) - 12 for key in keys[300:]
    )
    assert automaton.log_likelihood("omed_" + keys[0][5:]) == -math.inf
    for transitions, stop_log_prob in zip(
        automaton.moves, automaton.stops, strict=True
    ):
        assert math.exp(stop_log_prob) + sum(
            math.exp(log_prob) for _, log_prob in transitions.values()
        ) == pytest.approx(1)


def test_patterns_match_reference_on_random_fragments(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        "\n",
    ]
    fragments += ["AKIA", "😀", "0123abcd", "deadbee", "Q7Q7Q7Q", "/+", " ", "token=x"]
    texts = ["".join(RNG.choices(fragments, k=60)) for _ in range(500)]
    texts += [None, "", "word " * 200_000 + "secret=" + "a1" * 40_000]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(scan_secrets(spark, str(tmp_path)))
    assert all(
        any(row[f"n_{kind}"] for row in results.values())
        for kind in ("assign", "access", "hex")
    )
    for doc_id, text in enumerate(texts):
        row, spans = results[doc_id], find_reference_spans(text or "")
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("learned")
        ] == expected
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    # Synthetic credentials. In the second text, a hex span ends inside the assignment's name.
    docs = make_documents_df(
        spark, [f'😀 Token = "{"0f" * 8}"', f"{'1' * 15}apikey:AKIA{'Q' * 14}"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(scan_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(
        ["assign:2:27,hex:11:27", "hex:0:16,assign:15:40,access:22:40"]
    ):
        assert results[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (
        collect_by_id(fit_scanner(docs).redact(docs, "#"))[0].text == '😀 Token = "#"'
    )


def test_learned_formats_detect_secrets_without_keywords(spark):
    generator = TextGenerator(12)
    keyword_texts = [
        f"{generator.text(40)} token={make_fake_secret('tk-', ascii_letters, 28)}"
        for _ in range(80)
    ]
    bare_keys = [make_fake_secret("tk-", ascii_letters, 28) for _ in range(40)]
    clean_texts = [
        f"{generator.text(40)} tk-{''.join(generator.words(4))} {''.join(generator.words(5))}"
        for _ in range(80)
    ]
    docs = make_documents_df(
        spark,
        [f"é {key} {generator.text(40)}" for key in bare_keys]
        + keyword_texts
        + clean_texts,
    )
    results = collect_by_id(fit_scanner(docs).scan(docs))
    findings_by_doc = [
        [finding[:4] for finding in results[doc_id].findings] for doc_id in range(200)
    ]
    assert findings_by_doc[:40] == [[("learned", 2, 33, "assign")]] * 40
    assert all(
        [finding[0] for finding in findings] == ["assign"]
        for findings in findings_by_doc[40:120]
    )
    assert not any(findings_by_doc[120:])


def test_redaction_with_labelled_credentials_and_edge_case_rows(spark):
    labelled = [
        ("ticket", make_fake_secret("TCK", ascii_uppercase + digits, 20))
        for _ in range(101)
    ]
    (_, held_out_secret), filler = labelled.pop(), TextGenerator(13).text(2_000)
    credentials = [*labelled, (None, "x"), ("ticket", None)]
    text_with_secrets = (
        f"{held_out_secret} and password = '{make_fake_secret('', 'abcdef', 20)}'."
    )
    rows = [
        (1, text_with_secrets, "en", "a", 7),
        (None, None, None, None, None),
        (2, filler, "en", None, 7),
    ] * 2
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    scanner = fit_scanner(
        docs, spark.createDataFrame(credentials, "kind STRING, secret STRING")
    )
    expected = [(1, "# and password = '#'.", "en", "a", 21), *rows[1:3]] * 2
    assert bag(scanner.redact(docs, "#")) == bag(
        add_conflicting_columns(spark.createDataFrame(expected, DOCUMENTS_SCHEMA))
    )


@pytest.mark.parametrize("part_lengths", [[9], [12], [6, 6, 6]])
def test_short_and_dotted_formats_exclude_surrounding_punctuation(spark, part_lengths):
    generator = TextGenerator(14)

    def make_key() -> str:
        # Randomly generated; not a real credential.
        return "tk-" + ".".join(
            "".join(generator.choices(ascii_uppercase, k=n)) for n in part_lengths
        )

    templates = ["use {} now", "use {}.", "see.{}.then", "id={}"]
    bare_key_texts = [template.format(make_key()) for template in templates]
    clean_texts = [
        f"{''.join(generator.words(3))} {'.'.join(generator.words(4))}."
        for _ in range(40)
    ]
    keyword_texts = [f"{generator.text(40)} token={make_key()}" for _ in range(300)]
    docs = make_documents_df(spark, bare_key_texts + clean_texts + keyword_texts)
    redacted = collect_by_id(fit_scanner(docs).redact(docs, "#"))
    expected = [template.format("#") for template in templates] + clean_texts
    assert [redacted[doc_id].text for doc_id in range(len(expected))] == expected


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert fit_scanner(docs).scan(docs).isEmpty()
