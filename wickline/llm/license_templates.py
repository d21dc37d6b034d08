"""Templates of common license notices, labeled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version"
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_NOTICES = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["under the BSD 2-Clause License", _BSD_TWO_CLAUSES],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "GFDL-1.3": ["under the terms of the GNU Free Documentation License, Version 1.3"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ],
    **{
        spdx: [
            f"under the GNU {name}, version {version}",
            _GNU_NOTICE.format(name=name, version=version),
        ]
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {terms} {version}",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
}

STANDARD_TEMPLATES = (
    *(
        LicenseTemplate(spdx, text)
        for spdx, texts in _NOTICES.items()
        for text in texts
    ),
    *(LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NOTICES),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
