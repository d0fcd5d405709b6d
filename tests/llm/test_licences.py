"""Tests for licence detection and inheritance. All files and copyright holders are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.licence_texts import TEMPLATES, LICENCE_TERMS
from tillbook.llm.licences import detect_licences, scan_licences


def test_detects_every_template_as_embedded_comment(spark):
    def format_as_comment(text: str) -> str:
        return "# " + re.sub(r"(.{60}\S*) ", "\\1\n# ", text)

    texts = [
        f"{generate_text(n, n % 7 * 40)}\n{format_as_comment(text)}\n{generate_text(-n, n % 3 * 40)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = detect_licences(corpus(spark, enumerate(texts)))[
        "doc_id", "licence", "similarity"
    ]
    assert_rows_equal(
        result_df, [(n, licence, 1.0) for n, (licence, _) in enumerate(TEMPLATES)]
    )


def test_detects_variants_and_ignores_incidental_mentions(spark):
    bsd_variant = LICENCE_TERMS["BSD-3-Clause"].replace("holder", "firm")
    cases = {
        f"(c) Nobody. All rights reserved.\n{bsd_variant}": "BSD-3-Clause",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        f"{generate_text(0, 50_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "She studied at MIT and has a driving license, version 2.": None,
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    expected = [
        *enumerate(cases.values()),
        *((doc_id, None) for doc_id, _ in make_edge_case_rows()),
    ]
    assert_rows_equal(
        detect_licences(corpus(spark, rows)).select("doc_id", "licence"), expected
    )


def test_similarity_is_max_cosine_over_sliding_windows(spark):
    template, rng = "a b c a b d e", random.Random(2)
    texts = [
        " ".join(rng.choices(["a b", "c", "d e", "a", "x"], k=n % 25))
        for n in range(300)
    ]
    template_counts = Counter(pairwise(template.split()))

    def compute_cosine_similarity(window: list) -> float:
        unseen_idf = 1 + math.log(2)
        vector = {
            bigram: n * (1 if bigram in template_counts else unseen_idf)
            for bigram, n in Counter(window).items()
        }
        norm_product = math.hypot(*vector.values()) * math.hypot(
            *template_counts.values()
        )
        return round(
            sum(vector[bigram] * template_counts[bigram] for bigram in vector)
            / (norm_product or 1),
            6,
        )

    def compute_expected_similarity(text: str) -> float | None:
        bigrams = list(pairwise(text.split()))
        max_similarity = max(
            compute_cosine_similarity(bigrams[start : start + 6])
            for start in range(max(len(bigrams) - 5, 1))
        )
        return max_similarity if max_similarity >= 0.6 else None

    result_df = detect_licences(corpus(spark, enumerate(texts)), [("L", template)], 0.6)
    assert_rows_equal(
        result_df.select("doc_id", "similarity"),
        enumerate(map(compute_expected_similarity, texts)),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, -1], ids=["broadcast", "salted"])
def test_files_inherit_from_nearest_licence_file(spark, configure, broadcast_bytes):
    configure(broadcastBytes=broadcast_bytes, hotKeyRows=2)
    inherited_mit = ("MIT", "inherited", "app/LICENSE")
    inherited_isc = ("ISC", "inherited", "app/lib/COPYING.txt")
    cases = [
        ("app/LICENSE", LICENCE_TERMS["MIT"], "MIT", "licence_file", "app/LICENSE"),
        ("app/LICENSE-X", LICENCE_TERMS["ISC"], "ISC", "licence_file", "app/LICENSE-X"),
        *[("app/a.py", "code", *inherited_mit)] * 3,
        ("/app/./deep//er/b.py", None, *inherited_mit),
        ("app/library/license.py", "", *inherited_mit),
        ("app/own.py", LICENCE_TERMS["MPL-2.0"], "MPL-2.0", "header", "app/own.py"),
        (
            "app/lib/COPYING.txt",
            LICENCE_TERMS["ISC"],
            "ISC",
            "licence_file",
            "app/lib/COPYING.txt",
        ),
        ("app/lib/x/c.py", "code", *inherited_isc),
        (
            "app/odd/licence",
            "Ask us.",
            "NOASSERTION",
            "licence_file",
            "app/odd/licence",
        ),
        ("app/odd/d.py", "code", "NOASSERTION", "inherited", "app/odd/licence"),
        *[
            (path, "code", None, "none", None)
            for path in ("apple/e.py", "top.py", "", None)
        ],
    ]
    files_df = spark.createDataFrame(
        [case[:2] for case in cases], "path string, text string"
    )
    result_df = scan_licences(with_conflicting_columns(files_df)).filter(
        "folder = 'mine' AND own = 'mine'"
    )
    assert_rows_equal(
        result_df.select("path", "licence", "origin", "stated_in"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_root_licence_covers_all_paths_and_empty_input_returns_no_rows(spark):
    rows = [("LICENSE", LICENCE_TERMS["MIT"]), ("a/b/c.py", ""), (None, "")]
    files_df = spark.createDataFrame(rows, "path string, text string")
    assert_rows_equal(
        scan_licences(files_df).select("licence"), [("MIT",), ("MIT",), (None,)]
    )
    assert scan_licences(files_df.limit(0)).isEmpty()
