"""Finding licence texts and notices by the digest of their canonical form.

A text is brought to one canonical form: lower case, no punctuation, no copyright
lines, one spelling.  Two copies of a licence that differ only in these then have the
same digest, and a hash join with the digests of known licences names them.  Whole
documents are looked up, and so is every line, as notices stand on lines of their own.
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines that name the holder of the copyright, which differ from copy to copy; "(c) You must" and "(c) under" are clauses.
COPYRIGHT_LINE = r"(?i)^\W*(?:copyright\W*(?:\(c\)|©|[0-9]{4}|<|\[)|©|\(c\) (?!(?:you|under)\b))"
#: (pattern, replacement): spellings that licences use alike, brought to one form on both sides of the join.
SPELLINGS = [
    (r"([a-z])-([a-z])", "$1$2"),
    (r"cenc(e[ds]?|ing)\b", "cens$1"),
    (r"([a-z]{3})is(e[ds]?|ing|ation)\b", "$1iz$2"),
    (r"([a-z]{2})our(s|ed|able)?\b", "$1or$2"),
    (r"https?://", ""),
]

#: Names under which notices refer to a licence.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Headings that usually stand above a whole licence; copies without any are known too.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "The BSD 3-Clause License"],
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
        "Attribution-ShareAlike 4.0 International\n\nCreative Commons Attribution-ShareAlike 4.0 International Public License",
    ],
}
#: (pattern, replacement): wordings of a whole licence that are as usual as the one on file.
WORDINGS = {
    "BSD-2-Clause": (r"(?m)^[1-3]\. ", "* "),
    "BSD-3-Clause": (r"(?m)^[1-3]\. ", "* "),
    "GPL-2.0": (r"51 Franklin Street, Fifth Floor, Boston,\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
    "LGPL-2.1": (r"51 Franklin Street, Fifth Floor, Boston,\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
}
#: Where the terms end; what follows is advice that many copies leave out.
END_OF_TERMS = r"(?m)^\W*(?:END OF TERMS AND CONDITIONS|Creative Commons is not a party to its public licenses)"
PHRASES = ["", "Released under", "Licensed under", "Distributed under", "This work is licensed under", "This project is licensed under"]


def _usual_forms(licence: str, text: str) -> list[str]:
    """The text with and without its titles and the advice at its end, in each wording and line layout that matters."""
    bodies = [text]
    if licence in WORDINGS:
        bodies.append(re.sub(*WORDINGS[licence], text))
    for body in list(bodies):
        if end := re.search(END_OF_TERMS, body):
            bodies.append(body[: end.start()])
            if "END OF TERMS" in end[0]:
                bodies.append(body[: end.end()])
    rights = ["", "All rights reserved.\n\n"] if licence.startswith("BSD") else [""]
    forms = [
        (f"{title}\n\n" if title else "") + reserved + body
        for title, reserved, body in product(["", *TITLES.get(licence, [])], rights, bodies)
    ]
    copyright_line = re.compile(COPYRIGHT_LINE)
    if any(copyright_line.match(line) for line in text.split("\n")):
        # What a copyright line takes with it depends on where the lines break.
        paragraphs = [[" ".join(p.split()) for p in re.split(r"\n\s*\n", form)] for form in forms]
        forms += ["\n".join(p) for p in paragraphs]
        forms += [" ".join(p) for p in paragraphs if not copyright_line.match(p[0])]
    return forms


def known_texts() -> list[tuple[str, str]]:
    """(licence, text): whole licences from the files beside this module in their usual forms, and the usual notices."""
    folder = Path(__file__).with_name("licence_texts")
    whole = [
        (file.stem, form)
        for file in sorted(folder.glob("*.txt"))
        for form in _usual_forms(file.stem, file.read_text(encoding="utf-8"))
    ]
    notices = [
        (licence, f"{phrase} {article}{name}")
        for licence, names in NAMES.items()
        for name, phrase, article in product(names, PHRASES, ["", "the ", "a "])
    ]
    return whole + notices


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that has any letters or digits, without copyright lines."""
    spelled = F.lower(text)
    for pattern, replacement in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, replacement)
    lines = F.filter(F.split(spelled, "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    plain = F.transform(lines, lambda line: F.btrim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))
    return F.filter(plain, lambda line: line != "")


def _digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    known = spark.createDataFrame(texts, "licence string, text string")
    digest = F.sha2(F.array_join(canonical_lines(F.col("text")), " "), 256)
    return known.select(digest.alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", texts: list[tuple[str, str]] | None = None
) -> DataFrame:
    """One row per document: its id, the ``digest`` of its canonical form, ``licence`` and ``notices``.

    ``licence`` is set if the entire text is a known licence or notice; ``notices``
    lists the licences that single lines name, sorted.  ``texts`` are the known
    (licence, text) pairs, a fixed list.  Null texts, and texts without letters or
    digits, match nothing.  Rows that repeat an id share their notices; a row
    without an id has none.
    """
    known = F.broadcast(_digests(docs.sparkSession, known_texts() if texts is None else texts))
    lines = docs.select(F.col(id_column).alias("id"), canonical_lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    whole = F.when(F.size("lines") > 0, F.sha2(F.array_join("lines", " "), 256))
    digested = lines.select("id", whole.alias("digest"))
    each = lines.select("id", F.explode(F.array_distinct("lines")).alias("line"))
    notices = each.select("id", F.sha2("line", 256).alias("digest")).join(known, "digest").groupBy("id").agg(
        F.sort_array(F.collect_set("licence")).alias("notices")
    )
    return digested.join(known, "digest", "left").join(notices, "id", "left").select(
        F.col("id").alias(id_column), "digest", "licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
    )
