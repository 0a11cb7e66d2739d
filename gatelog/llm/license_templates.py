"""Text templates for detecting common licenses."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license, labeled with its SPDX identifier."""

    license: str
    kind: str
    text: str


# Commonly cited license names, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}

# Creative Commons license terms, combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Permission grants and standard notices to be included in licensed works.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {} as published by the Free Software Foundation, either {} of the License, or (at
    your option) any later version."""
_NOTICES = (
    {
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        "BSD-2-Clause": _BSD_GRANT,
        "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    | {
        spdx: _GNU_NOTICE.format(*name.split(", "))
        for spdx, name in _LICENSE_NAMES.items()
        if "GPL" in spdx
    }
)


def standard_templates() -> list[LicenseTemplate]:
    """Return full-text, notice, name-mention and SPDX tag templates for widely used licenses."""
    templates = [
        LicenseTemplate(spdx, "notice", text) for spdx, text in _NOTICES.items()
    ]
    for spdx, name in _LICENSE_NAMES.items():
        templates.append(LicenseTemplate(spdx, "mention", f"under the {name}"))
        templates.append(
            LicenseTemplate(spdx, "tag", f"SPDX-License-Identifier: {spdx}")
        )
    for terms in _CC_COMBINATIONS:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            for name in (f"CC {terms}", f"Creative Commons {expanded_terms}"):
                templates.append(
                    LicenseTemplate(
                        f"CC-{terms}-{version}", "mention", f"{name} {version}"
                    )
                )
    return [
        *templates,
        LicenseTemplate("CC0-1.0", "mention", "CC0 1.0"),
        *_full_text_templates(),
    ]


def _full_text_templates() -> list[LicenseTemplate]:
    """Load the bundled full license texts, which omit appendices on how to apply the license."""
    paths = files("gatelog.llm").joinpath("license_texts").iterdir()
    return sorted(
        LicenseTemplate(
            path.name.removesuffix(".txt"),
            "text",
            path.read_text(encoding="utf-8").strip(),
        )
        for path in paths
        if path.name.endswith(".txt")
    )
