"""Licence notice templates used by the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a licence notice and the key phrases that must match exactly.

    If `key_phrases` is empty, the entire text must match. `overrides` suppresses matches of the
    given label that follow shortly after, for licences that include another licence's wording.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    overrides: str | None = None


# Short phrases that identify a licence family in any context.
PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_GNU_HEADER = (
    "free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licences cited by name and version, as (SPDX id prefix, name, version).
_VERSIONED_LICENSES = (
    ("apache", "Apache License", "2.0"),
    ("artistic", "Artistic License", "2.0"),
    ("bsl", "Boost Software License", "1.0"),
    ("busl", "Business Source License", "1.1"),
    ("cddl", "Common Development and Distribution License", "1.0"),
    ("elastic", "Elastic License", "2.0"),
    ("epl", "Eclipse Public License", "1.0"),
    ("epl", "Eclipse Public License", "2.0"),
    ("eupl", "European Union Public Licence", "1.2"),
    ("gfdl", "GNU Free Documentation License", "1.3"),
    ("mpl", "Mozilla Public License", "1.1"),
    ("mpl", "Mozilla Public License", "2.0"),
    ("ofl", "SIL Open Font License", "1.1"),
)

# Names and standard opening text of common public licences, labelled by SPDX id.
_NOTICES = (
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    *(
        Template(f"{spdx_prefix}-{version}", f"{name}{separator}{version}")
        for spdx_prefix, name, version in _VERSIONED_LICENSES
        for separator in (" ", ", Version ", " v. ", " v")
    ),
    Template("sspl-1.0", "Server Side Public License"),
    Template("odbl-1.0", "Open Database License"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "be used to endorse or promote products derived from this software without specific "
        "prior written permission",
        ("endorse or promote", "written permission"),
    ),
    Template(
        "bsd-4-clause",
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement",
        ("advertising materials", "must display"),
        overrides="bsd-3-clause",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("for any purpose", "redistribute it freely"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0"),
    *(
        Template(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            _GNU_HEADER.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"cc-{terms.lower()}-{version}", text)
        for terms, name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ),
)

TEMPLATES = (*PHRASES, *_NOTICES)
