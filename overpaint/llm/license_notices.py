"""Reference texts for detecting common licenses: their short notices and best-known standard passages."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A reference text for a license. Texts within a ``family`` are so similar that only the best match should count."""

    license: str
    family: str
    text: str


def _build_gpl_notices(short_name: str, title: str, version: str) -> list[Notice]:
    texts = (
        f"licensed under the GNU {title}, version {version}",
        f"under the terms of the GNU {title} as published by the Free Software Foundation, either version {version} "
        "of the License",
    )
    return [Notice(f"{short_name}-{float(version)}", "GPL", text) for text in texts]


def _build_cc_notices(terms: str, title: str, version: str) -> list[Notice]:
    texts = (f"CC {terms} {version}", f"Creative Commons {title} {version}")
    return [Notice(f"CC-{terms}-{version}", "CC", text) for text in texts]


_GPL_LICENSES = (
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_TEXT_NOTICES = (
    Notice("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    Notice("MIT", "MIT", "under the MIT License"),
    Notice(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice("BSD", "BSD", _BSD_CONDITIONS),
    Notice(
        "BSD-3-Clause",
        "BSD",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    Notice(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Notice(
        "MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Notice("MPL-2.0", "MPL", "Mozilla Public License, version 2.0"),
    Notice(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("CC0-1.0", "CC0", "CC0 1.0"),
    *(
        notice
        for gpl_license in _GPL_LICENSES
        for notice in _build_gpl_notices(*gpl_license)
    ),
    *(
        notice
        for terms, title in _CC_TERMS.items()
        for version in ("3.0", "4.0")
        for notice in _build_cc_notices(terms, title, version)
    ),
)
_SPDX_FAMILIES = {
    notice.license: notice.family for notice in _TEXT_NOTICES if notice.license != "BSD"
} | {"BSD-2-Clause": "BSD"}

NOTICES = (
    *_TEXT_NOTICES,
    *(
        Notice(name, family, f"SPDX-License-Identifier: {name}")
        for name, family in _SPDX_FAMILIES.items()
    ),
    Notice("All-Rights-Reserved", "Reserved", "All rights reserved"),
)
