"""Templates for common licence statements, labelled by SPDX identifier."""

from importlib.resources import files

# Common names for each licence, and the statement templates they are substituted into.
_LICENCE_ALIASES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "GFDL": ["the GNU Free Documentation License"],
    "GPL": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}
_STATEMENT_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Under the terms of {}",
]

# The conditions that Creative Commons licences combine.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# The standard GNU notice, and the name and version to substitute for each licence.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def build_standard_templates() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs for full licences, notices and one-line statements."""
    aliases_by_licence = dict(_LICENCE_ALIASES)
    for variant in _CC_VARIANTS:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        for version in ("3.0", "4.0"):
            long_aliases = [
                f"{article} Creative Commons {full_name} {version}"
                for article in ("a", "the")
            ]
            aliases_by_licence[f"CC-{variant}-{version}"] = [
                f"CC {variant} {version}",
                *long_aliases,
            ]

    templates = [(ALL_RIGHTS_RESERVED, "All rights reserved")]
    for licence, aliases in aliases_by_licence.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, statement.format(alias))
            for statement in _STATEMENT_TEMPLATES
            for alias in aliases
        ]
    templates += [
        (licence, _GNU_NOTICE.format(*parts))
        for licence, parts in _GNU_LICENCES.items()
    ]
    for file in files(__package__).joinpath("licence_texts").iterdir():
        templates.append(
            (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        )
    return sorted(templates)
