"""Built-in templates: the public text of short licences, standard headers and one-line notices.

Licences are identified by SPDX identifier, or by family name when the text does not specify a version.
"""

from collections.abc import Iterator
from pathlib import Path

Template = tuple[str, str]

# Titles used to refer to each licence in notices.
_LICENCE_TITLES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
}

# Title and versions of each GNU licence family.
_GNU_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# Creative Commons licence codes with their full names, followed by the supported versions.
_CC_LICENCES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

_STATEMENTS = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_NON_SPDX_LICENCES = {"All-Rights-Reserved", "BSD", *_GNU_LICENCES}


def read_templates(directory: str | Path) -> list[Template]:
    """Read a (licence, text) pair from each `<licence>.txt` file in a local directory, such as the SPDX texts."""
    return [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


def built_in_templates() -> list[Template]:
    """Return the default templates for a licence scan."""
    templates = [
        *read_templates(Path(__file__).with_name("texts")),
        *_generate_notices(),
        *_STATEMENTS,
    ]
    spdx_ids = sorted({licence for licence, _ in templates} - _NON_SPDX_LICENCES)
    return templates + [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in spdx_ids
    ]


def _generate_notices() -> Iterator[Template]:
    for licence, titles in _LICENCE_TITLES.items():
        for title in titles:
            yield licence, f"the {title}"
    for family, (title, versions) in _GNU_LICENCES.items():
        yield family, f"the {title}"
        for version in versions:
            short_version = version.removesuffix(".0")
            yield f"{family}-{version}", f"the {title}, version {short_version}"
            yield f"{family}-{version}", f"the {title} v{short_version}"
            for prefix in ("the", "under", "GNU"):
                yield f"{family}-{version}", f"{prefix} {family}v{short_version}"
            yield f"{family}-{version}", _GNU_HEADER.format(
                title=title, version=short_version
            )
    for code, full_name in _CC_LICENCES.items():
        for version in _CC_VERSIONS:
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {full_name} {version}"
