"""Licence texts and notices found by the digest of their canonical form. Built from Spark's own functions only.

The canonical form has no case, punctuation, titles, copyright lines or layout, and one spelling where several are in
use. A whole document, or a whole line of it, is a known licence if its digest is in the table of known ones.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings to treat as equal, and the one to keep; whole words, after everything is in lower case.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "noncommercial": "non commercial",
    "merchantability": "merchantibility",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
    "1 redistributions": "redistributions",
    "2 redistributions": "redistributions",
    "3 neither": "neither",
    "ty coon": "moe ghoul",
    "gnu library general": "gnu lesser general",
    "philosophy why not lgpl": "licenses why not lgpl",
    "http fsf org everyone": "everyone",
}

# A copyright line begins, signs and comment marks aside, with "copyright", "(c)" or the sign and names a year, or it
# goes on with a sign, a blank to fill in or a name. Lines of a licence's own text may begin with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}(\n©]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}|©|copyright[^\p{L}\p{N}(\n]*(?:\(c\)|[©\[<{]|\x20"
    r"(?!(?:and|are|also|doctrines?|file|holders?|if|in|information|interests?|is|laws?|licen[sc]\w*|line|notices?|on|or|owners?"
    r"|ownership|permission|retained|statements?|status|the|to|treaty)\b)\p{L}))[^\n]*$"
)
# Lines in canonical form that stand above licence texts and are no part of them.
_TITLE = (
    r"^(?:all rights reserved|(?:the )?(?:mit|expat|isc|(?:(?:new|modified|revised|simplified) )?bsd(?: [23] clause)?)"
    r"(?: (?:new|modified|revised|simplified))?(?: or (?:new|modified|revised|simplified))* license(?: (?:mit|expat|isc|bsd))?)$"
)
# Places of a canonical text where each holder puts a name or an address, and what stands there instead.
_HOLDERS = {
    r" neither the name of (?:[^ ]+ ){1,20}?nor the names of ": " neither the name of the copyright owner nor the names of ",
    r" provided by (?:[^ ]+ ){1,20}?as is ": " provided by the copyright owners as is ",
    r" in no event shall (?:[^ ]+ ){1,20}?be liable ": " in no event shall the copyright owner be liable ",
    r" write to the free software foundation inc (?:51 franklin|59 temple|675 mass) (?:[^ ]+ ){1,6}?ma \d{5}(?: \d{4})?(?: usa)? ": (
        " see http www gnu org licenses "
    ),
    r" (?:51 franklin|59 temple|675 mass) (?:[^ ]+ ){1,6}?ma \d{5}(?: \d{4})?(?: usa)? ": " ",
}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_NO_WARRANTY_BSD = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Licence identifiers with texts that declare them: full texts, and the notices in common use.
KNOWN = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
        "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    ("BSD-2-Clause", _BSD + _NO_WARRANTY_BSD),
    (
        "BSD-3-Clause",
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. " + _NO_WARRANTY_BSD,
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def _full_texts() -> list[tuple[str, str]]:
    """The longer licences, from the files beside this module; with and without the advice on their use that may follow."""
    found = []
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text, end = file.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.split(end)[0]
        found += [(file.name.removesuffix(".txt"), t) for t in dict.fromkeys([text, terms, terms + end if end in text else text])]
    return found


KNOWN += _full_texts()


def _respelled(text: Column, spellings: dict[str, str]) -> Column:
    for other, kept in spellings.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {kept} "))
    return text


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without blank lines, copyright lines and titles."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.concat(F.lit(" "), F.replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    lines = F.transform(F.split(_respelled(out, SPELLINGS), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(_TITLE))


def canonical_text(lines: Column) -> Column:
    """One text of canonical lines, the same wherever its lines were broken and whoever the holder is."""
    out = F.concat(F.lit(" "), F.array_join(lines, " "), F.lit(" "))
    out = _respelled(out, {other: kept for other, kept in SPELLINGS.items() if " " in other})
    for pattern, kept in _HOLDERS.items():
        out = F.regexp_replace(out, pattern, kept)
    return F.trim(out)


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that documents consist of or state in a line of their own.

    ``known`` has ``licence`` and ``text``. Result: ``doc_id``, ``licence``, ``whole`` (the entire document is that
    licence text) and ``n_lines`` (lines that state it), one row per document and licence found. Null, empty and blank
    texts hold none. Rows that repeat a ``doc_id`` are counted together.
    """
    digests = known.select("licence", _digest(canonical_text(canonical_lines(F.col("text")))).alias("digest")).distinct()
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    unit = F.struct(F.lit(True).alias("whole"), canonical_text(F.col("lines")).alias("text"))

    def of_one_line(line: Column) -> Column:
        full_text = line.contains(" as is ")
        return F.struct(F.lit(False).alias("whole"), F.when(full_text, canonical_text(F.array(line))).otherwise(line).alias("text"))

    of_line = F.transform("lines", of_one_line)
    units = lines.select("doc_id", F.explode(F.concat(F.array(unit), of_line)).alias("unit"))
    return (
        units.where("unit.text != ''")
        .select("doc_id", "unit.whole", _digest(F.col("unit.text")).alias("digest"))
        .join(digests, "digest")
        .groupBy("doc_id", "licence")
        .agg(F.max("whole").alias("whole"), F.count_if(~F.col("whole")).alias("n_lines"))
    )


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    known = spark.createDataFrame(KNOWN, "licence string, text string")
    return find_licences(documents, F.broadcast(known))  # the fixed list above, whatever the size of the corpus
