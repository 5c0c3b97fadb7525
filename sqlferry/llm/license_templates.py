"""Default text templates for the license scan, keyed by SPDX identifier."""

from __future__ import annotations

# A one-sentence notice is one of these prefixes followed by one of the license names below.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# The standard header or grant clause of each license.
LICENSE_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Proprietary": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates() -> list[tuple[str, str]]:
    """Return the default (license id, template text) pairs."""
    names = list(LICENSE_NAMES.items())
    for code, title in CREATIVE_COMMONS.items():
        variants = (
            f"CC {code} 4.0",
            f"a Creative Commons {title} 4.0 International License",
        )
        names += [(f"CC-{code}-4.0", variant) for variant in variants]
    templates = [
        (license_id, f"{prefix} {name}")
        for license_id, name in names
        for prefix in NOTICE_PREFIXES
    ]
    for license_id, full_name in LICENSE_NAMES.items():
        if "GNU" in full_name:
            name, version = full_name.split(", version ")
            templates.append(
                (license_id, GNU_HEADER.format(name=name, version=version))
            )
    return templates + list(LICENSE_GRANTS.items())
