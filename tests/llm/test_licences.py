"""Test licence detection on notices worded differently from the training examples."""

import textwrap
from itertools import product

import pytest

from landledger.llm import licence_model, licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

HELD_OUT = [
    (
        "mit",
        "This project is released under the MIT license; see the file for details.",
    ),
    (
        "mit",
        "PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining a copy of this "
        "software",
    ),
    ("apache", '# Licensed under the Apache License, Version 2.0 (the "License");'),
    (
        "gpl",
        "Our code is distributed under the GNU General Public License, version 2 or later.",
    ),
    ("lgpl", "The library is licensed under the GNU Lesser General Public License v3."),
    ("agpl", "// SPDX-License-Identifier: AGPL-3.0-or-later"),
    (
        "bsd",
        " * Redistributions of source code must retain the above copyright notice, this list of "
        "conditions",
    ),
    ("cc-by", "Photos are licensed under CC BY 4.0 unless noted."),
    ("cc-by-sa", "Text is released under CC-BY-SA 4.0; more terms may apply."),
    ("cc-by-nc", f"{text(1, 300)} Licensed under CC BY-NC 4.0. {text(2, 300)}"),
    ("proprietary", "© 2019 Example Ltd. All Rights Reserved."),
    ("unknown", "Licensed under the Frobnicator Community License."),
    (
        "unknown",
        "The general public was released under the bridge, as all rights groups asked.",
    ),
    ("unknown", "He lost his license to fly an Apache."),
]
HEADERS = {
    "gpl": "Frob is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation, either version 3 of "
    "the License, or (at your option) any later version.",
    "agpl": "Frob is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU Affero General Public License as published by the Free Software Foundation.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
}


@pytest.fixture(scope="module")
def model(spark):
    return licence_model.train(
        make_documents_df(
            spark, [(n, text(n, 50)) for n in range(300)] + EDGE_CASE_ROWS
        )
    )


def test_classifies_held_out_notices_by_family(spark, model):
    rows = enumerate(
        f"{text(notice, 40)}\n{notice}\n{text(0, 40)}" for _, notice in HELD_OUT
    )
    licences_df = licences.scan(make_documents_df(spark, rows), model)
    assert_rows(
        licences_df.select("doc_id", "family"),
        enumerate(family for family, _ in HELD_OUT),
    )


def test_templates_confirm_whole_notices_but_not_fragments(spark, model):
    content = "Released under the MIT License.\n\nhereby granted, free of charge, to any person"
    assert_rows(
        licences.find_notices(
            make_documents_df(spark, [(1, content)]), model
        ).selectExpr(
            "paragraph", "family", "probability > 0.5", "similarity = 1", "confirmed"
        ),
        [(0, "mit", True, True, True), (2, "mit", True, False, False)],
    )


def test_wrapped_headers_are_parsed_as_one_paragraph(spark, model):
    cases = list(
        product(
            HEADERS.items(), [(64, "# ", "\n"), (72, " * ", "\r\n"), (100, "", "\n")]
        )
    )
    texts = [
        newline.join(
            prefix + line
            for line in ["A tool.", "", *textwrap.wrap(header, width), "", "x"]
        )
        for (_, header), (width, prefix, newline) in cases
    ]
    notices_df = licences.find_notices(
        make_documents_df(spark, enumerate(texts)), model
    )
    assert_rows(
        notices_df.select("doc_id", "paragraph", "family", "confirmed"),
        [(doc_id, 2, family, True) for doc_id, ((family, _), _) in enumerate(cases)],
    )


def test_scan_handles_edge_cases_and_multiple_licences(spark, model):
    dual_licensed = "Licensed under the Apache License\nReleased under MIT"
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, dual_licensed),
                (1, dual_licensed),
                (1, dual_licensed),
            ],
        )
    )
    assert_rows(
        licences.scan(docs_df, model).select("doc_id", "families", "n_unconfirmed"),
        [(row[0], [], 0) for row in EDGE_CASE_ROWS]
        + [(n, ["apache", "mit"], 0) for n in (None, 1, 1)],
    )
