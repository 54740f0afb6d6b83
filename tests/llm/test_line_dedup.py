"""Tests for template-based line deduplication."""

import random
from collections import Counter
from itertools import product

import pytest

from rotorwear.llm.line_dedup import drop_template_lines
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

# The names and notices are synthetic test data.
NAMES = ["ana", "bo", "cy", "dee", "eli", "fay"]
STEMS = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
LAST_EDITED_TEMPLATE = "This page was last edited by {}son in {}ville"


def fill_template(template, seed):
    return template.format(*random.Random(seed).choices(STEMS, k=2))


def collect_deduplicated_texts(spark, texts):
    return [
        row.text
        for row in sorted(
            drop_template_lines(
                create_documents_df(spark, list(enumerate(texts)))
            ).collect()
        )
    ]


def test_drops_only_lines_matching_recurring_templates(spark):
    rows, expected = make_edge_case_rows(), []
    for doc_id, text in rows:
        expected.append((doc_id, text or "", (text or "").count("\n") + 1, 0))
    for doc_id, name in enumerate(NAMES):
        boilerplate = [
            "All rights reserved.",
            f"{doc_id}:00 request took {doc_id * 17} ms",
            f"This page  was last edited by {name} in spring",
        ]
        content = [
            generate_text(doc_id, 12),
            "",
            f"{doc_id} {doc_id + 1}",
            "It was a " + " ".join(f"{name}{letter}" for letter in "abcdef"),
            *(
                ["Shared by too few documents"]
                if doc_id < 4
                else ["Repeated within two documents"] * 5
            ),
        ]
        lines = [
            boilerplate[0],
            *content[:2],
            boilerplate[1],
            *content[2:],
            boilerplate[2],
        ]
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, "\n".join(content), len(lines), 3))
    rows += [
        (50, "All rights reserved."),
        (50, "All rights reserved."),
        (None, "All rights reserved."),
    ]
    expected += [(50, "", 1, 1), (50, "", 1, 1), (None, "All rights reserved.", 1, 0)]

    assert Counter(
        map(tuple, drop_template_lines(create_documents_df(spark, rows)).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("n_docs", [100, 5_000, 20_000])
def test_drops_two_field_template_regardless_of_value_frequency(spark, n_docs):
    clean_texts = [
        f"This page was {generate_text(doc_id, 6, STEMS)}\n{generate_text(doc_id, 12)}"
        for doc_id in range(n_docs)
    ]
    actual = collect_deduplicated_texts(
        spark,
        [
            f"{fill_template(LAST_EDITED_TEMPLATE, doc_id)}\n{text}"
            for doc_id, text in enumerate(clean_texts)
        ],
    )
    assert sum("last edited by" in text for text in actual) == 0
    assert actual == clean_texts


def test_drops_rare_templates_sharing_prefix_and_values_with_frequent_template(spark):
    boilerplate = [
        *(fill_template(LAST_EDITED_TEMPLATE, seed) for seed in range(20_000)),
        *(
            fill_template("This page was first written for {}son near {}ville", seed)
            for seed in range(5)
        ),
        *["This page was left blank on purpose, dear reader"] * 5,
    ]
    below_threshold_lines = [
        fill_template("This page was once read to {}son outside {}ville", seed)
        for seed in range(4)
    ]
    actual = collect_deduplicated_texts(spark, below_threshold_lines + boilerplate)
    assert actual[:4] == below_threshold_lines and not any(actual[4:])


def test_drops_mostly_numeric_lines_only_if_they_share_a_word(spark):
    clean_texts = [f"1 2 3 4 {name}" for name in NAMES]
    assert (
        collect_deduplicated_texts(
            spark, [f"{text}\n5 6 7 8 views" for text in clean_texts]
        )
        == clean_texts
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_template_lines(create_documents_df(spark, [])).isEmpty()
