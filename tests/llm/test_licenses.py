import re
from itertools import combinations, pairwise
from random import Random

import pytest

from stressledger.llm import jobs
from stressledger.llm.license_templates import get_standard_templates
from stressledger.llm.licenses import scan_licenses
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import make_edge_case_documents, generate_text, read_table_rows

TEMPLATES = get_standard_templates()
MIT = TEMPLATES[0][1]
ISC = TEMPLATES[1][1]
BSD = TEMPLATES[3][1]


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def dice(left_tokens: list[str], right_tokens: list[str]) -> float:
    a = set(pairwise(left_tokens))
    b = set(pairwise(right_tokens))
    return 2 * len(a & b) / (len(a) + len(b))


def find_matching_windows(
    tokens: list[str], template: str, percent: int = 80
) -> list[tuple]:
    """Return (Dice score, start index, length) for every window that meets the threshold.

    The search is brute force. Windows with more shared bigrams and higher scores sort first.
    """
    template_bigrams = set(pairwise(tokenize(template)))
    matches = []
    for start, end in combinations(range(len(tokens) + 1), 2):
        bigrams = set(pairwise(tokens[start:end]))
        n_shared = len(bigrams & template_bigrams)
        if (
            score := 2 * n_shared / (len(bigrams) + len(template_bigrams))
        ) >= percent / 100:
            matches.append(
                (-score * score * n_shared, start - end, (score, start, end - start))
            )
    return [window for *_, window in sorted(matches)]


def scan(spark, texts, **options) -> list[list]:
    df = create_local_dataframe(
        spark, [(text, 0) for text in texts], "text string, matches int"
    )
    return [row.matches for row in scan_licenses(df, **options).collect()]


def test_detects_every_template_embedded_in_text(spark):
    actual = scan(
        spark,
        [
            f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
            for _, text in TEMPLATES
        ],
    )
    assert actual == [
        [(name, 1.0, 30, len(tokenize(text)))] for name, text in TEMPLATES
    ]


def test_size_pruning_keeps_best_matching_template(spark):
    def replace_every_nth_word(text: str, n: int) -> str:
        return " ".join(
            "zzz" if i % n == 7 else word for i, word in enumerate(tokenize(text))
        )

    texts = [
        replace_every_nth_word(text, n) for _, text in TEMPLATES[:11] for n in (15, 40)
    ]
    texts += [text[: len(text) * 4 // 5] for _, text in TEMPLATES[:11]]
    for text, (match,) in zip(texts, scan(spark, texts)):
        window = tokenize(text)[match.first_word : match.first_word + match.n_words]
        neg_score, name = min(
            (-dice(window, tokenize(template)), name) for name, template in TEMPLATES
        )
        assert (match.license, match.dice) == (name, pytest.approx(-neg_score))


def test_licenses_with_substituted_holders_match_best_window(spark):
    # The copyright holders are fictional.
    holder = "Acme Widget Corporation"
    cases = [
        ("ISC", ISC, re.sub(r"THE\sAUTHOR", holder, ISC)),
        ("BSD-3-Clause", BSD, re.sub(r"(?i)the copyright holder\b", holder, BSD)),
        ("MIT", MIT, MIT.replace("AUTHORS", " ".join(f"name{n}" for n in range(60)))),
        ("ISC", ISC, ISC.replace("AUTHOR BE", "blank " * 150 + "BE")),
    ]
    texts = [
        f"{generate_text(1, 10)} {text} {generate_text(2, 10)}" for _, _, text in cases
    ]
    for (name, template, license_text), text, matches in zip(
        cases, texts, scan(spark, texts)
    ):
        best = find_matching_windows(tokenize(text), template)[0]
        assert matches == [(name, *best)] and best[1:] == (
            10,
            len(tokenize(license_text)),
        )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_misses_no_window_that_meets_threshold(spark, percent):
    rng = Random(percent)
    template = "a b c d a b e f g"
    fragments = [
        template,
        "a b c d",
        "a b e f g",
        "c d a",
        "e f",
        "x",
        "y z",
        "x x x x x x x x",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 10))) for _ in range(300)]
    for text, matches in zip(
        texts, scan(spark, texts, templates=[("A", template)], percent=percent)
    ):
        tokens, boundaries = tokenize(text), [0]
        for _, score, first_word, n_words in matches:
            assert (
                score
                == dice(tokens[first_word : first_word + n_words], tokenize(template))
                >= percent / 100
            )
            boundaries += [first_word, first_word + n_words]
        for start, end in zip(boundaries[::2], [*boundaries[1::2], len(tokens)]):
            assert not find_matching_windows(tokens[start:end], template, percent)


def test_detects_notice_adjacent_to_wording_from_other_templates(spark):
    cases = {
        f"This {subject} is distributed under the {name} License{suffix}": [
            (name, 1.0, 3, 5)
        ]
        for subject in ("software", "program")
        for name in ("MIT", "ISC")
        for suffix in (".", " for more details.")
    }
    assert scan(spark, cases) == list(cases.values())
    actual = scan(spark, [f"This software is {text}" for _, text in TEMPLATES])
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(n, 1.0)] for n, _ in TEMPLATES
    ]


def test_normalizes_layout_case_and_spelling_and_separates_adjacent_notices(spark):
    commented = "\n".join(f" * {line}" for line in MIT.upper().splitlines())
    cases = {
        f"/* Copyright 2020 Nobody\n{commented}\n */": ["MIT"],
        "released under\nthe MIT LICENCE": ["MIT"],
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "LicenseRef-All-Rights-Reserved",
            "Apache-2.0",
        ],
        f"{generate_text(1, 60_000)}\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the Lighthouse License.": [],
        "He lost the copy of the license, and of the software, in the rights of way.": [],
    }
    assert [
        [match.license for match in matches] for matches in scan(spark, cases)
    ] == list(cases.values())


def test_custom_templates_with_tie_breaking_and_inclusive_threshold(spark):
    templates = [
        ("B", "a b c d e f g"),
        ("A", "a b c d e f g"),
        ("none", "word"),
        ("null", None),
    ]
    at_threshold, below_threshold = scan(
        spark, ["a b c d e", "a b c d"], templates=templates
    )
    assert (at_threshold, below_threshold) == ([("A", 0.8, 0, 5)], [])


def test_edge_case_documents_have_no_matches(spark):
    assert scan(spark, [text for _, text in make_edge_case_documents()]) == [[]] * len(
        make_edge_case_documents()
    )


def test_job_detects_sample_notices_without_shuffles_joins_or_python_udfs(
    spark, sample_dir
):
    notices = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    expected = {
        doc_id: ",".join(
            name for name, phrase in notices.items() if phrase in text.lower()
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    scanned_df = jobs.license_scan(spark, sample_dir)
    assert {row.doc_id: row.licenses for row in scanned_df.collect()} == expected
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange|Join", plan)
