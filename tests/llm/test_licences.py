"""Licences are found whatever their wrapping, case, spelling and copyright holder."""

import textwrap
from pathlib import Path

from muster.llm import licences
from muster.llm.licences import known_texts, scan_licences


def test_copies_of_a_licence_match(spark):
    mit = next(text for licence, text in known_texts() if licence == "MIT")
    other = "Copyright (c) 2020 Some One\n\n" + " ".join(mit.upper().split()).replace("SUBLICENSE", "sub-licence").replace('"', "'")
    changed = mit.replace("free of charge", "for a fee")
    rows = [
        (1, mit), (2, other), (3, changed), (4, "My text.\nReleased under the MIT Licence\nThe end."), (5, None), (6, ""), (7, "—\n…"),
        (8, "licensed under CC BY-NC 4.0."), (8, "licensed under CC BY-NC 4.0."), (None, "MIT License"),
    ]
    found = sorted(((r.doc_id, r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()), key=str)
    one = (8, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"])
    assert found == sorted(
        [(1, "MIT", []), (2, "MIT", ["MIT"]), (3, None, []), (4, None, ["MIT"]), (5, None, []), (6, None, []), (7, None, []), one, one, (None, "MIT", [])], key=str
    )


def test_every_known_text_has_its_own_digest(spark):
    texts = known_texts()
    rows = [(i, text) for i, (_, text) in enumerate(texts)]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: licence for i, (licence, _) in enumerate(texts)}
    assert scan_licences(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_whole_licences_match_with_and_without_their_titles(spark):
    folder = Path(licences.__file__).with_name("licence_texts")
    holder = "Copyright (c) 2020 Some One\n\n"
    texts = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in [
        "MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0",
    ]}
    cases = [(name, text) for name, text in texts.items()]
    cases += [(name, f"{licences.TITLES[name][0]}\n\n{holder}{text}") for name, text in texts.items()]
    narrow = "\n\n".join(textwrap.fill(p, 50) for p in texts["Apache-2.0"].split("\n\n"))
    cases += [("Apache-2.0", narrow), ("Apache-2.0", texts["Apache-2.0"].split("   END OF TERMS")[0])]
    cases += [(None, texts["Apache-2.0"].replace("(c) You must retain", "(c) You must remove"))]
    rows = [(i, text) for i, (_, text) in enumerate(cases)]
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}
