"""Finding licence notices in texts, by the Dice coefficient over word bigrams.

Each line is compared with the licence templates: twice the number of shared bigrams
over the sum of both numbers. Two lines can only reach a coefficient of t if neither
has more than (2 - t) / t times the bigrams of the other, so most lines meet no
template at all. Everything runs as Spark expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licences by their SPDX identifiers, with the names that notices give them.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
}

# Customary notices of common licences, and the opening sentences of their texts: whole, and as
# far as the first line of a wrapped copy goes. BSD and GPL are sentences that all versions share.
TEMPLATES = [
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((key, f"{verb} under the {name}") for key, name in NAMES.items() for verb in ("Licensed", "Released")),
    *((key, f"SPDX-License-Identifier: {key}") for key in NAMES),
]

LEAST_DICE = 0.8


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def bigrams(text: Column) -> Column:
    """The different pairs of neighbouring words, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def pairs(words: Column) -> Column:
        rest = F.size(words) - 1
        return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))

    return F.array_distinct(once(words, pairs))


def find_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: float = LEAST_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Lines that match a licence template: the id, line_number (from 1), licence, dice and line.

    Of several templates the most similar counts, and of equal ones the licence
    last in the alphabet. NULL texts and lines of one word match none. Each row
    of a repeated id gives its own lines.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates, "licence string, template string").select(
        "licence", bigrams(F.col("template")).alias("bigrams")
    )
    known = [tuple(row) for row in known.collect()]  # as many rows as there are templates
    options = F.array(
        *(
            F.struct(
                F.lit(name).alias("licence"), F.lit(pairs).alias("bigrams"), F.lit(len(pairs)).alias("n")
            )
            for name, pairs in known
        )
    )
    reach = (2 - least) / least + 1e-9  # so that rounding excludes nothing
    fewest, most = min(len(pairs) for _, pairs in known) / reach, max(len(pairs) for _, pairs in known) * reach
    read = F.transform(F.split(docs[text_col], "\n"), lambda line: F.struct(line.alias("line"), bigrams(line).alias("pairs")))
    lines = docs.select(docs[id_col].alias("id"), F.posexplode(read).alias("at", "read")).select("id", "at", "read.*")
    size = F.size("pairs")
    fitting = F.filter(options, lambda t: (t["n"] <= size * reach) & (size <= t["n"] * reach))
    scored = F.transform(
        fitting,
        lambda t: F.struct(
            (2 * F.size(F.array_intersect(t["bigrams"], F.col("pairs"))) / (t["n"] + size)).alias("dice"),
            t["licence"].alias("licence"),
        ),
    )
    return (
        lines.where(size.between(fewest, most))
        .select("id", "at", "line", F.inline(F.array(F.array_max(scored))))
        .where(F.col("dice") >= least)
        .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("line_number"), "licence", "dice", "line")
    )
