"""Standard text of common license notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass

# License categories, from least to most restrictive. A modified notice could impose any terms,
# so it needs manual review.
UNKNOWN = "unknown"
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    UNKNOWN,
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseNotice:
    """One wording of a license notice, with the license's category in ``terms``.

    If ``is_name`` is set, the wording matches only after a prefix such as "licensed under". The
    ``replaceable`` phrases are placeholders that may be substituted with other text.
    """

    license: str
    terms: str
    wording: str
    is_name: bool = False
    replaceable: tuple[str, ...] = ()


# License aliases used in short notices, in addition to the SPDX identifiers.
_LICENSE_NAMES = {
    ("MIT", "permissive"): ("MIT License",),
    ("ISC", "permissive"): ("ISC License",),
    ("Apache-2.0", "permissive"): ("Apache License, Version 2.0",),
    ("BSD-2-Clause", "permissive"): ("2-Clause BSD License",),
    ("BSD-3-Clause", "permissive"): ("3-Clause BSD License",),
    ("MPL-2.0", "copyleft"): ("Mozilla Public License, version 2.0",),
    ("CC0-1.0", "public_domain"): ("CC0", "Creative Commons Zero"),
}

# GNU licenses as (short name, long name, versions).
_GNU_LICENSES = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)

# Creative Commons licenses as (short name, long name, category), followed by their versions.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Placeholders in the grant clauses for the name of the work or its owner.
_REPLACEABLE_PHRASES = ("This program", "the copyright holder")

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation, either "
    "version {} of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# The opening grant clause of each license or its standard file header.
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_GRANT.format("", "2"),
    "GPL-3.0": _GNU_GRANT.format("", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero ", "3"),
}


def build_standard_notices() -> list[LicenseNotice]:
    """Build notices for common license names, identifiers and grants, and "All rights reserved".

    A license named without a version gets an unversioned identifier.
    """
    names = dict(_LICENSE_NAMES)
    for short_name, long_name, versions in _GNU_LICENSES:
        for suffix in ("", *(f"-{version}" for version in versions)):
            names[f"{short_name}{suffix}", "copyleft"] = (
                f"GNU {short_name}{suffix}",
                f"GNU {long_name}{suffix}",
            )
    for short_name, long_name, terms in _CREATIVE_COMMONS_LICENSES:
        for suffix in ("", *(f"-{version}" for version in _CREATIVE_COMMONS_VERSIONS)):
            names[f"CC-{short_name}{suffix}", terms] = (
                f"Creative Commons {long_name}{suffix}",
            )

    notices = [
        LicenseNotice("All-Rights-Reserved", "proprietary", "All rights reserved.")
    ]
    for (license_id, terms), aliases in names.items():
        for name in (license_id, *aliases):
            notices.append(LicenseNotice(license_id, terms, name, is_name=True))
        if grant := _GRANTS.get(license_id):
            replaceable = tuple(
                phrase for phrase in _REPLACEABLE_PHRASES if phrase in grant
            )
            notices.append(
                LicenseNotice(license_id, terms, grant, replaceable=replaceable)
            )
    return notices
