"""License names and standard notices, used as templates by :mod:`license_scan`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Minimum word-level similarity for a notice to match. Names require an exact match.
NOTICE_SIMILARITY = 0.8

# (label, license name) pairs. The first four are the most common.
COMMON_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)
OTHER_NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("mit", "SPDX-License-Identifier: MIT"),
)

# (label, grant clause) pairs, taken from each license's standard notice.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build a template DataFrame of license names followed by notices, with a zero-based ``template_id``."""
    names = [(*name, 1.0) for name in COMMON_NAMES + OTHER_NAMES]
    notices = [(*notice, NOTICE_SIMILARITY) for notice in NOTICES]
    rows = array(
        *(
            struct(*map(lit, (template_id, *row)))
            for template_id, row in enumerate(names + notices)
        )
    )
    return spark.range(0, 1, 1, 1).select(
        inline(rows).alias("template_id", "label", "text", "min_similarity")
    )
