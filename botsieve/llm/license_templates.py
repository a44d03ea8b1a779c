"""Reference texts for common licences and the short notices that refer to them.

Long licence texts are stored in the ``licenses`` directory, as published by their stewards.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a licence, identified by its SPDX identifier where it has one.

    ``telling`` holds the required keywords that distinguish this licence from similar ones. A match must align all
    of them.
    """

    license: str
    text: str
    telling: str = ""


def load_templates(folder: Traversable) -> list[LicenseTemplate]:
    """Load a template from each ``<identifier>.txt`` in a folder. Appendices are stripped, as copies often omit them."""
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".txt")),
        key=lambda file: file.name,
    )
    texts = (
        file.read_text(encoding="utf-8").partition("END OF TERMS AND CONDITIONS")[0]
        for file in files
    )
    return [
        LicenseTemplate(file.name.removesuffix(".txt"), text)
        for file, text in zip(files, texts)
    ]


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_OPENINGS = ("", "All rights reserved.")

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_LICENSES = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License", "MIT"),
    *(
        LicenseTemplate("BSD-2-Clause", f"{prefix} {_BSD}", prefix)
        for prefix in _BSD_OPENINGS
    ),
    *(
        LicenseTemplate(
            "BSD-3-Clause", f"{prefix} {_BSD} {_BSD_THIRD_CLAUSE}", f"{prefix} endorse"
        )
        for prefix in _BSD_OPENINGS
    ),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "under the Apache License, Version 2.0", "under Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id,
            notice.format(name=name, version=version),
            f"under GNU {name} {version}",
        )
        for spdx_id, name, version in _GNU_LICENSES
        for notice in (_GNU, "under the GNU {name} Public License, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", notice, notice)
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for notice in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    *load_templates(resources.files(__package__) / "licenses"),
)
