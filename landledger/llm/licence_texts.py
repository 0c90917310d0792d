"""Reference texts for training the licence classifier and for comparison with detected notices."""

from __future__ import annotations

UNKNOWN = "unknown"

# Templates for notices that grant a licence by name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
)
# Common licence names by family. Names under ``UNKNOWN`` belong to no supported family.
LICENCE_NAMES = {
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    "apache": ("the Apache License, Version 2.0", "the Apache License", "Apache 2.0"),
    "bsd": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "cc-by": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPLv3",
    ),
    "lgpl": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "mit": ("the MIT License", "the MIT Licence", "MIT"),
    "mpl": ("the Mozilla Public License, version 2.0", "MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
    UNKNOWN: (
        "the Eclipse Public License, version 2.0",
        "the Artistic License",
        "the Boost Software License",
        "the SIL Open Font License",
        "the Open Government Licence",
        "the GNU Free Documentation License",
        "the same conditions",
        "state law",
    ),
}
# Standard licence notices and SPDX tags by family.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without the prior written permission of the "
        "publisher",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    # Hard negatives: ordinary sentences that share vocabulary with the notices.
    UNKNOWN: (
        "You must show your driving license to the officer and obtain a copy of the report",
        "All seats are reserved, and the rights of the general public are not affected",
        "She studied at MIT before she joined a software foundation",
        "The Apache lived in what is now the southwest of the United States",
        "A gnu is a large antelope that is found on the plains of Africa",
        "Version 2.0 of the program was released in March, and version 3 is free of charge",
        "This work is the subject of a creative writing course at an international school",
        "The House of Commons agreed to the terms and conditions of the treaty",
        "The source of the river is distributed over a list of small lakes",
        "It is as it was, for this is by and from that which they are to be with on a day",
        "The file can be opened in Mozilla Firefox with or without permission",
        "Alle Menschen haben die gleichen Rechte",
        "Tous les billets sont réservés",
        "Todos los niños tienen derechos",
    ),
}


def list_wordings() -> list[dict[str, str]]:
    """Return ``family`` and ``text`` records for all name/template pairs and standard notices."""
    templated = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return [{"family": family, "text": text} for family, text in templated + notices]
