"""Tests for licence detection. Copyright holders and surrounding texts are synthetic."""

import re
import textwrap

import pytest
from pyspark.sql import functions as F

from moodwire.llm import licences, queries
from moodwire.llm.known_licences import LICENCES, Licence
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    sha256,
    add_extra_columns,
)

LICENCE_TEXTS = {
    licence.identifier: licence.texts[0] for licence in LICENCES if licence.texts
}


def rewrap_text(text, width, prefix=""):
    return textwrap.indent(textwrap.fill(" ".join(text.split()), width), prefix)


@pytest.fixture(scope="module")
def known(spark):
    return licences.build_catalogue(spark)


def test_matching_ignores_layout_copyright_and_spelling_but_not_wording(spark, known):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    apache = LICENCE_TEXTS["Apache-2.0"]
    respelled_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted_bsd = re.sub(r"(?m)^\d\.", " *", bsd).replace(
        "COPYRIGHT HOLDER", "COPYRIGHT\nOWNER"
    )
    full_text_matches = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Jo Doe\n\n{mit}": "MIT",
        f"© Jo Doe\r\n(C) 2031 Someone\r\n{respelled_mit.upper()}": "MIT",
        f"Copyright 2031, Example Ltd.\nAll rights reserved.\n\n{bulleted_bsd}": "BSD-3-Clause",
        rewrap_text(apache.replace("http:", "https:"), 60, "# "): "Apache-2.0",
        **{rewrap_text(mit, width, " * "): "MIT" for width in range(20, 60)},
        **{text: name for name, text in LICENCE_TEXTS.items()},
    }
    cases = [(text, [name], "text") for text, name in full_text_matches.items()] + [
        (mit + "\nNot for military use.", [], None),
        (mit + " 禁止商用", [], None),
        (mit.replace("without\nrestriction", "with restriction"), [], None),
        ("This is not released under the MIT License.", [], None),
        ("A story.\nLICENCED under CC BY-NC 4.0\nThe end.", ["CC-BY-NC-4.0"], "line"),
        (
            rewrap_text(LICENCE_TEXTS["MPL-2.0"], 50, "// ") + "\n//\nint x;",
            ["MPL-2.0"],
            "paragraph",
        ),
    ]
    result = licences.detect_licences(
        documents(spark, [(n, c[0]) for n, c in enumerate(cases)]), known
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(result.select("doc_id", "licences", "scope"), expected)


def test_embedded_licence_requires_all_paragraphs_in_consecutive_order(spark, known):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    grant, condition, disclaimer = mit.split("\n\n")
    comment = re.sub("(?m)^", " * ", f"Copyright 2031 Jo Doe\n\n{mit}")
    unwrapped = "\n".join(
        " ".join(part.split()) for part in (grant, condition, disclaimer)
    )
    cases = [
        (f"/*\n{comment}\n */\nint x;", ["MIT"], "paragraph"),
        (
            f"Bundled:\n\n{bsd}\n\nAnd:\n\n{mit}\n\n{mit}",
            ["BSD-3-Clause", "MIT"],
            "paragraph",
        ),
        (f"About\n{unwrapped}\nContact", ["MIT"], "line"),
        (f"{grant}\n\nNot for military use.\n\n{condition}\n\n{disclaimer}", [], None),
        (f"{condition}\n\n{grant}\n\n{disclaimer}", [], None),
        (grant, [], None),
    ]
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(cases)] * 3)
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        licences.detect_licences(docs, known).select("doc_id", "licences", "scope"),
        expected,
    )


def test_each_canonical_digest_maps_to_one_licence(known):
    licence_counts = known.groupBy(licences.canonical_digest("text")).agg(
        F.count_distinct("licence").alias("n")
    )
    assert licence_counts.where("n > 1").isEmpty()


def test_query_finds_all_notices_without_python_udfs(spark, corpus, texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }

    def normalize_lines(text):
        return set(re.sub(r"[^\w\n]", "", text.lower()).split("\n"))

    result = queries.document_licences(spark, corpus)
    expected = [
        (
            doc_id,
            [
                name
                for notice, name in notices.items()
                if normalize_lines(notice) <= doc_lines
            ],
        )
        for doc_id, doc_lines in zip(texts, map(normalize_lines, texts.values()))
    ]
    assert any(matches for _, matches in expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert get_physical_plan(result).count("lower(") == 1
    assert_rows_equal(result.select("doc_id", "licences"), expected)


def test_handles_edge_case_rows_with_custom_catalogue(spark, any_limits):
    custom_licences = [
        Licence("Open", "permissive", (), ("Use it.", "")),
        Licence("Ours", "house", (), ("No!",)),
    ]
    docs = documents(spark, [*make_edge_case_rows(), (99, "use it\nno")])
    docs = add_extra_columns(docs, "digest", "scope", "lines", "entry")
    result = licences.detect_licences(
        docs, licences.build_catalogue(spark, custom_licences)
    ).toArrow()
    unmatched = [(doc_id, [], None) for doc_id in dict(make_edge_case_rows())]
    actual = result.select(["doc_id", "licences", "category"])
    assert_rows_equal(actual, [*unmatched, (99, ["Open", "Ours"], "house")])
    assert {sha256(""), sha256("twowords")} <= set(result["digest"].to_pylist())


def test_empty_input_returns_no_rows(spark, known):
    assert licences.detect_licences(documents(spark, []), known).isEmpty()
