"""Default phrases and notices used for license detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# (label, phrase) pairs that match anywhere in a document.
BASE_PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# The notice that the GNU licenses ask authors to put in their files.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as"
    " published by the Free Software Foundation"
)

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license notices as (label, text) pairs.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", _GNU_NOTICE.format("General Public License")),
    ("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    ("lgpl", "Lesser General Public License"),
    ("agpl", _GNU_NOTICE.format("Affero General Public License")),
    ("agpl", "Affero General Public License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution"),
    *(
        (f"cc-{code.lower()}", phrase)
        for code, name in _CREATIVE_COMMONS.items()
        for phrase in (f"CC {code}", f"Creative Commons {name}")
    ),
    ("all-rights-reserved", "All rights reserved"),
)


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the base phrases and notices as a DataFrame of `label`, `text` and `is_base`."""
    rows = [
        struct(lit(label), lit(text), lit(templates is BASE_PHRASES))
        for templates in (BASE_PHRASES, NOTICES)
        for label, text in templates
    ]
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(inline(array(*rows))).toDF("label", "text", "is_base")
