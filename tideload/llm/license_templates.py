"""Notice templates for licence detection. The wording comes from each licence's standard header or grant."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice reported as `label`. All `key_phrases` must match verbatim, while other words may vary.

    Without key phrases, the entire text is treated as one key phrase. Matching ignores case and punctuation.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases for which every occurrence is counted and its position recorded.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Creative Commons licence codes and their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licences: label, name, and version as it appears in notices.
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "epl",
        "under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        ("Free Documentation License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(LicenseTemplate(f"cc-{code}", f"CC {code}") for code in _CREATIVE_COMMONS),
    *(
        LicenseTemplate(f"cc-{code}", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(label, f"{name}, version {version}")
        for label, name, version in _GNU
    ),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation; either version {version} of the License",
            (name, f"version {version}"),
        )
        for label, name, version in _GNU
    ),
)
