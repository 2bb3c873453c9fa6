"""Synthetic training examples for a corpus without PII annotations.

Random values in PII formats, and hard negatives in similar formats, are inserted into snippets of
the corpus at known offsets. Prefer hand-annotated data where available, since the model only learns
the formats it is trained on.
"""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import or_empty
from curbcount.llm.support.tables import balanced_sample
from curbcount.sources.workspace import stage

# The character set for each template placeholder.
_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}

# Entries are (kind, prefixes, formats). A kind of None marks hard negatives; "" means no prefix.
_TEMPLATE_FAMILIES = (
    (
        "email",
        ("", "mail ", "contact: "),
        ("????[at]?????[dot]com", "???.???? (at) ????.org"),
    ),
    ("email", ("", "write to "), ("????? at ?????? dot com", "????## @ ?????.net")),
    (
        "ip",
        ("", "host ", "IP "),
        ("2001:db8:%%%%::%%%%:%%", "%%%#:%%%%:%%:%%%%:%:%%%%:%%%:%%%%"),
    ),
    (
        "card",
        ("", "card ", "Visa: "),
        ("#" * 16, "#### #### #### ####", "####-####-####-####"),
    ),
    ("card", ("card no. ", "pay with "), ("#### ###### #####", "#" * 15, "#" * 13)),
    (
        "phone",
        ("", "call ", "Tel. "),
        ("(###) ###-####", "###-###-####", "###.###.####"),
    ),
    (
        "phone",
        ("", "phone: ", "fax "),
        ("0# ## ## ## ##", "0## #### ####", "1-###-###-####"),
    ),
    (
        "phone",
        ("call ", "mobile: "),
        ("#" * 10, "###-####", "0### #######", "### ### ####"),
    ),
    ("ssn", ("", "SSN ", "social security no. "), ("###-##-####",)),
    (
        "iban",
        ("", "IBAN ", "account "),
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14),
    ),
    (
        "secret",
        ('token = "', "api key: ", "password="),
        ("%" * 40, "&" * 40, "%" * 32, "*" * 28),
    ),
    ("secret", ("", "Bearer ", "secret "), ("??_#" + "*" * 35, "??-#" + "*" * 23)),
    (
        None,
        ("order ", "invoice no. ", "tracking "),
        ("#" * 16, "#" * 10, "###-###-####"),
    ),
    (
        None,
        ("part ", "serial "),
        ("###-##-####", "####-####-####-####", "^^" + "#" * 14),
    ),
    (
        None,
        ("", "ISBN ", "timestamp "),
        ("978-#-###-#####-#", "978" + "#" * 10, "1" + "#" * 9),
    ),
    (
        None,
        ("", "date ", "on "),
        ("20##-0#-1#", "1#.0#.19##", "19##-20##", "20##-0#-2# 1#:##:##"),
    ),
    (
        None,
        ("", "version ", "build "),
        ("#.##.3###.##", "1#.#.4####.###", "3##.4##.5##.6##"),
    ),
    (
        None,
        ("", "total ", "$"),
        ("#####", "#######", "########", "## ### ###", "######.##"),
    ),
    (
        None,
        ("", "page ", "figure "),
        ("###-###", "# # ## ## ###", "#.##########", "+#.## (#.##)"),
    ),
    (
        None,
        ("", "commit ", "checksum "),
        ("%" * 40, "%" * 32, "%" * 64, "?????-????-??????-20##"),
    ),
    (None, ("", "we "), ("???? at ????.^??", "????? at #.##", "???? at ?????.txt")),
)
_SNIPPET_CHARS = 80


def _choose_by_hash(choices: Column, *salt: Column) -> Column:
    return choices[F.pmod(F.xxhash64("seed", *salt), F.size(choices))]


def _fill_placeholder(sign: Column, at: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(_ALPHABETS)), F.lit(list(_ALPHABETS.values()))
    )
    return _choose_by_hash(F.split(F.coalesce(alphabets[sign], sign), ""), at)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 6000, max_docs: int = 1000
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and ``spans`` from up to ``max_docs`` docs."""
    head = F.left(or_empty("text"), F.lit(_SNIPPET_CHARS))
    snippets = docs.select(
        "doc_id", F.regexp_replace(head, r"[^\p{L} .,]", "").alias("snippet")
    )
    empty_snippet = docs.sparkSession.range(1).select(F.lit("").alias("snippet"))
    sample = balanced_sample(snippets, F.lit("any"), max_docs, snippets.columns)
    sample = stage(sample.select("snippet").union(empty_snippet).distinct())

    templates = [
        {"kind": kind, "leads": prefixes, "format": fmt}
        for kind, prefixes, formats in _TEMPLATE_FAMILIES
        for fmt in formats
    ]
    schema = "array<struct<kind:string,leads:array<string>,format:string>>"
    copy_index = F.explode(
        F.sequence(F.lit(0), F.lit((n_examples - 1) // sample.count()))
    )
    with_template = (
        sample.withColumn("copy", copy_index)
        .withColumn("seed", F.xxhash64("snippet", "copy"))
        .withColumn(
            "of", _choose_by_hash(F.from_json(F.lit(json.dumps(templates)), schema))
        )
    )
    left, right = (
        slicer("snippet", F.lit(_SNIPPET_CHARS // 2)) for slicer in (F.left, F.right)
    )
    parts = with_template.select(
        F.col("of.kind"),
        F.concat(
            left, F.lit(" "), _choose_by_hash(F.col("of.leads"), F.lit("lead"))
        ).alias("before"),
        F.array_join(
            F.transform(F.split("of.format", ""), _fill_placeholder), ""
        ).alias("value"),
        F.concat(
            _choose_by_hash(F.lit([" ", ". ", ", ", '" ', "\n"]), F.lit("end")), right
        ).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        start.alias("start"), (start + F.length("value")).alias("end"), "kind"
    )
    spans = F.when(F.col("kind").isNotNull(), F.array(span)).otherwise(F.array())
    text = F.concat("before", "value", "after")
    return stage(parts.select(text.alias("text"), spans.alias("spans")))
