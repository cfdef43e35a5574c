"""Default phrases and notice templates for license detection."""

# Phrases that identify a license wherever their words appear consecutively, mapped to license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Excerpts from standard public license notices, keyed by license label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "Licensed under the Apache License",
        "Apache License, Version 2.0",
    ],
    "bsd": [
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution License"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 Public Domain Dedication"],
    "gpl": ["under the GNU General Public License"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "reserved": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
