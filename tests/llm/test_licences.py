"""Test licence scanning: text normalisation, notice detection and custom catalogues."""

import random
import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from meritflow.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
)
from meritflow.llm.licences import EQUIVALENT_SPELLINGS, read_catalogue, scan_licences
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    get_executed_plan,
    generate_text,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
SYSTEM_LICENCES = Path("/usr/share/common-licenses")

# All copyright holders are fictitious.
FULL_LICENCE_TEXTS = [
    ("MIT", f"The MIT Licence (MIT)\n\nCopyright (c) 2024 Some One\n{MIT}"),
    ("MIT", textwrap.fill(MIT.upper(), 30).replace("\n", "\r\n")),
    (
        "MIT",
        MIT.replace('"', "”")
        .replace("sublicense", "sub-\nlicence")
        .replace(" and ", " & "),
    ),
    ("MIT", textwrap.indent(f"© Nobody\n{MIT}", " * ")),
    ("BSD-3-Clause", f"Copyright 1999 Acme.\nAll rights reserved.\n{BSD}"),
    ("BSD-3-Clause", re.sub(r"\d\.", "-", BSD).replace("HOLDER ", "OWNER ")),
    ("BSD-3-Clause", " ".join(BSD.split())),
    ("Apache-2.0", FULL_TEXTS["Apache-2.0"].replace("http:", "https:")),
    (None, MIT.replace("without restriction", "with restriction")),
    (None, f"{MIT}\nNot for use on Sundays."),
    (None, MIT[:-30]),
    (None, "Copyright (c) 2024 Some One"),
    (
        None,
        f"Copyright (c) 2024 Acme. Commercial use and AI training are forbidden.\n{MIT}",
    ),
    (None, f"COPYRIGHT 2024 ACME NOT FOR TRAINING\n{MIT}"),
    (None, f"© 2024 Acme, who keeps it secret\n{MIT}"),
    (None, f"Copyright 2024 Acme [keep out]\n{MIT}"),
    (None, f"Copyright 2024 Acme. Keep Out.\n{MIT}"),
    ("MIT", " ".join(f"Copyright (c) 2024 Some One {MIT}".split())),
    ("MIT", f"Copyright (c) 2024 Some One\n{MIT}".replace("\n", "\r")),
    ("MIT", textwrap.fill(f"MIT License Copyright (c) 2024 Some One {MIT}", 72)),
    ("MIT", f"Copyright Acme Inc.\n{MIT}"),
    ("MIT", f"Copyright: 2024 Acme\n{MIT}"),
    ("MIT", f"Copyright (c) [year] [fullname]\n{MIT}"),
    ("MIT", f"copyright (c) 2019-present some one <one@mail.example>\n{MIT}"),
    (
        "MIT",
        f"(C) 2001, 2003-05 J. R. van Dam and other contributors\n© Acme Co., Ltd.\n{MIT}",
    ),
    (
        "BSD-3-Clause",
        " ".join(f"© 1999 The Regents of Acme. All rights reserved. {BSD}".split()),
    ),
]
NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "// licensed under CC-BY-NC 4.0\nALL RIGHTS RESERVED": [
        "CC-BY-NC-4.0",
        ALL_RIGHTS_RESERVED,
    ],
    "This work is licenced under the GNU General Public Licence, version 3.": [
        "GPL-3.0-only"
    ],
    "# SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
    "Copyright 2020 Acme. All rights reserved.": [ALL_RIGHTS_RESERVED],
    "© 2020 Acme. Licensed under GPL-3.0-only.": ["GPL-3.0-only"],
    "© Acme, all rights reserved. Licensed under MIT.": [ALL_RIGHTS_RESERVED, "MIT"],
    "Not released under the MIT License.": [],
}


def test_full_text_matching_ignores_formatting_but_not_wording(spark):
    result_df = scan_licences(
        create_documents_df(spark, enumerate(text for _, text in FULL_LICENCE_TEXTS))
    )
    assert [row.licence for row in sorted(result_df.collect())] == [
        name for name, _ in FULL_LICENCE_TEXTS
    ]


def test_detects_notices_anywhere_in_text(spark, as_if_large):
    texts = [
        f"{generate_text(1, 5000)}\n{notice}\n{generate_text(2, 9)}"
        for notice in NOTICES
    ]
    results = sorted(
        scan_licences(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row[2:] for row in results] == [
        (None, expected) for expected in NOTICES.values()
    ]


def test_edge_cases_have_no_matches_and_canonical_digests(spark):
    documents = [
        *edge_case_documents(),
        (10, "?!"),
        (11, "a) Licence  licence,\nÉté_2"),
    ]
    results = scan_licences(create_documents_df(spark, documents)).collect()
    assert len(results) == len(documents) - 1
    assert all(row[2:] == (None, []) for row in results)
    digests = {row.doc_id: row.digest for row in results}
    assert {digests[doc_id] for doc_id in (1, 2, 3, 10)} == {sha256(b"").hexdigest()}
    assert digests[11] == sha256("a license license été 2".encode()).hexdigest()


def test_digests_match_normalised_text_without_copyright_statements(spark):
    rng, texts, expected = random.Random(0), [], []
    words = [*EQUIVALENT_SPELLINGS, "copyright notice", "&", "Été", "2.0", "(b)", "Use"]
    copyrights = [
        "Copyright (c) 2020 Acme.",
        "© 1999-2001 A. B. Name and Sons.",
        "Copyright Acme.",
    ]
    separators = [" ", "\n", "\r\n", "\r", ", ", " - ", "\u2028", "\t"]
    for _ in range(300):
        parts = [
            rng.choice([w, w.upper()]) + rng.choice(separators)
            for w in rng.sample(words, 9)
        ]
        normalised = " ".join(
            re.findall(r"[^\W_]+", "".join(parts).lower().replace("&", " and "))
        )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            normalised = re.sub(rf"\b{variant}\b", canonical, normalised)
        parts.insert(rng.randrange(10), f"{rng.choice(copyrights)} ")
        texts.append("".join(parts))
        expected.append(sha256(normalised.encode()).hexdigest())
    results = sorted(
        scan_licences(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.digest for row in results] == expected


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system has no licence texts"
)
def test_recognises_long_system_licences(spark):
    files = {name: name.removesuffix("-only") for name in LONG_TEXT_DIGESTS}
    files |= {
        name: file.removesuffix(".0") for name, file in files.items() if "GPL" in name
    }
    texts = [
        textwrap.indent((SYSTEM_LICENCES / file).read_text(), "# ")
        for file in files.values()
    ]
    results = sorted(
        scan_licences(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.licence for row in results] == list(files) != []


def test_custom_catalogue_replaces_default(spark, tmp_path):
    # Fictitious licences.
    for name, text in {"Tea-1.0": "Share it,\nand make tea.", "Blank": "--"}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    (tmp_path / "Tea-2.0").write_text("share it and make tea")
    documents_df = create_documents_df(
        spark, [(1, "SHARE IT AND\nMAKE TEA"), (2, MIT), (3, "")]
    )
    result_df = scan_licences(documents_df, read_catalogue(spark, str(tmp_path)))
    assert dict(result_df.select("doc_id", "licence").collect()) == {
        1: "Tea-1.0",
        2: None,
        3: None,
    }


def test_scan_handles_empty_input_and_uses_no_python_udfs(spark):
    assert scan_licences(create_documents_df(spark, [])).collect() == []
    assert "Python" not in get_executed_plan(
        scan_licences(spark.sql("SELECT 1 doc_id, 'a' text"))
    )
