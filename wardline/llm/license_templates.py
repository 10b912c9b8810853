"""Templates for license detection: common license names and the standard notice text of each license."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text whose matches are tagged with `label`.

    Without `key_phrases`, the text must match word for word. With them, approximate matches are allowed, but
    every key phrase must be present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of four license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names that identify a specific version, a variant or another license.
SPECIFIC_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsl-1.0", "Boost Software License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("epl", "Eclipse Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
)

# Common identifiers from the SPDX license list.
_SPDX_IDS = (
    "AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 "
    "Unlicense Zlib"
).split()
SPDX_TAGS = tuple(
    Template(name.lower(), f"SPDX-License-Identifier: {name}") for name in _SPDX_IDS
)


def _gnu_notice(label: str, name: str, version: str) -> Template:
    return Template(
        label,
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License",
        (name, f"version {version} of the License"),
    )


# The key sentences of the standard license notices.
NOTICES = (
    _gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    _gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance with"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("Mozilla Public License, v. 2.0",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered software", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("is granted to anyone", "alter it and redistribute it freely"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *SPECIFIC_NAMES, *SPDX_TAGS, *NOTICES)
