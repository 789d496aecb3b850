"""Standard notice templates for common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license's notice or terms."""

    license: str
    text: str


_DECLARING_VERBS = ("Licensed", "Released", "Distributed", "Available", "Published")

# License names as they appear in declarations such as "Licensed under <name>".
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "CC0-1.0": ("CC0 1.0",),
}

# Title and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license titles, keyed by code.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Opening grants and file headers prescribed by the licenses themselves.
_PASSAGES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies.",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without "
    "modification, are permitted provided that the following conditions are met",
    "BSD-3-Clause": "nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
    "v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build the default templates: license excerpts and each "<verb> under <name>" declaration."""
    names = dict(_LICENSE_NAMES)
    templates = [LicenseTemplate(*entry) for entry in _PASSAGES.items()]
    for license_id, (title, version) in _GNU_LICENSES.items():
        names[license_id] = (f"the {title}, version {version}",)
        notice = (
            f"under the terms of the {title} as published by the Free Software Foundation, "
            f"either version {version} of the License"
        )
        templates.append(LicenseTemplate(license_id, notice))
    for code, title in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            short_name = f"CC {code} {version}"
            full_name = f"a Creative Commons {title} {version}"
            names[f"CC-{code}-{version}"] = (short_name, full_name)
    return templates + [
        LicenseTemplate(license_id, f"{verb} under {name}")
        for license_id, aliases in names.items()
        for name in aliases
        for verb in _DECLARING_VERBS
    ]
