"""Records that suit flagged copies, against trying every record of a similar title."""

import os
import re
from pyspark.sql import functions as F

from shelfcheck.functions import marc


def plain_title(text):
    field = re.search(r'<datafield tag="245"[^>]*>(.*?)</datafield>', text, re.S)[1]
    parts = " ".join(re.findall(r'<subfield code="a">(.*?)</subfield>', field, re.S))
    return " ".join(re.findall(r"[^\W_]+", parts.lower()))


def alike(a, b):
    a, b = ({x[k : k + 3] for k in range(max(1, len(x) - 2))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_title_ignores_case_marks_and_markup(spark):
    texts = [
        '<record><DATAFIELD ind1="1" TAG="245" ind2="0">\n<subfield code="a">The CAT &amp; the </subfield>'
        '<subfield code="b">not this</subfield><subfield code="a">Dog-2 :</subfield></datafield></record>',
        '<record><datafield tag="245"><subfield code="a"> the cat, THE dog 2</subfield></datafield></record>',
        "<record></record>",
    ]
    found = spark.createDataFrame([(t,) for t in texts], "marc string").select(marc.title(F.col("marc"))).collect()
    assert [r[0] for r in found] == ["the cat the dog 2", "the cat the dog 2", ""]
