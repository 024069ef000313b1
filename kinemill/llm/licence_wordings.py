"""Templates for the licence classifier's training examples. `{}` is a licence name placeholder."""

# Phrases that apply a licence to a work.
GRANT_TEMPLATES = """\
Licensed under {}
Licensed under the {}
Licensed under a {}
This project is licensed under the terms of the {}
This work is licensed under a {}
Released under {}
Released under the {}
The code is released as {}
Distributed under the {}
Distributed under the terms of the {}
Distributed subject to the {}
Published under {}
This article is published under a {}
Available under {}
The data are made available under the {}
Provided under the {}
Offered under {} terms
Shared under {}
Used under {}
Reproduced under the {}
Covered by the {}
All files in this folder are covered by {}
Use of this source code is governed by a {}
This file is subject to the terms of the {}
you can redistribute it and/or modify it under the terms of the {} as published by
It may be copied and modified according to the {}
You are free to use this software under the conditions of the {}
Permission is granted to copy this document under the {}
The authors license this work to you under the {}
We release our models and code under {}
The software is open source under the {}
Open-sourced software licensed under the {}
Dual licensed under the {} or
Licensed under either of {} or
Licensed under or {} at your option
Licensed as {}
Licensed {}
The library is {} licensed
Except where otherwise noted, content on this site is licensed under {}
Copyright 2020 the authors, {} license
Image by the author, via the archive, license {}
Licensing: {}
License type: {}
The license is {}
Our license of choice is the {}
Terms of use: {}
The {} License
See the {} license for more details
You should have received a copy of the {} license along with this program
You may obtain a copy of the License at https://www.{}
To view a copy of this license, visit http://{}
under the {}
under {}""".splitlines()

# Licence grants written as header or metadata fields.
FIELD_TEMPLATES = [
    "License: {} or",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "License: or {}",
]

# Optional suffixes for a licence name.
VERSION_SUFFIXES = (
    ",,,,License,2.0,2.1,v3,Version 2.0,3.0 or later,4.0 International".split(",")
)

# Stop words and generic terms for works, which carry no signal for any class.
NEUTRAL_WORDS = (
    "the the the a a an of and or in on at to for with by from as is is are was be it its this that"
    " these we you they our can may has have library software code work project"
)

# Phrases that mention a licence without applying it to a work.
MENTION_TEMPLATES = """\
What is the {}
What does the {} mean
What is the difference between the {} and others
How does the {} differ from
Why did people choose the {}
Should I choose the {}
Which is better, {} or
A comparison of the {} with others
This essay compares the {} and
{} versus
{} vs
A short history of the {}
The {} was written by
The {} was drafted in 1989
The {} is popular among companies
The most popular one is the {}
Critics of the {} argue
The talk explains the {}
The chapter discusses the {}
A debate about the {}
Questions about {}
The court ruled that the {} is enforceable
They were sued for violating the {}
A violation of the {}
{} violations
Lawyers disagree whether the {}
It is compatible with the {}
{} compatible
Licenses such as the {}
For example, the {}""".splitlines()

# Sentences in which a short name does not refer to a licence.
HOMONYM_TEMPLATES = """\
She studied at {}
He was a student at {} and has a license to teach
Researchers from {} said
The {} server was updated to version 2.4
It runs on {} systems
Published by {} Press
The {} team won
Install {} and restart
A professor of {} University
The {} report was released under pressure
The facts are known to the {}
The {} protocol""".splitlines()

# Sentences that share vocabulary with notices but state no known licence or reservation of rights.
HARD_NEGATIVES = """\
The prisoner was released under the terms of the agreement
The bar is licensed under the laws of the state
Licensed under the terms of a separate agreement
Released under the usual license
SPDX-License-Identifier: NOASSERTION
The general public was not informed
The gnu is a lesser known antelope
The bill was published by the Commons
Creative people deserve attribution
All seats are reserved
All people have equal rights
Permission is granted to any person over 18
The domain is public, and its use is free of charge
The information was leaked and is already in the public domain
No part of this plan may be changed
Send the source code and a copy of this file, with me in cc, by 4""".splitlines()

# Licensing terms that suggest a nearby short name refers to a licence.
CUE_WORDS = "license licensed licensing under terms release released copyright".split()

# Negations cancel the notice that follows, contrast words end a negation's scope, and retractions
# cancel the preceding notice.
NEGATIONS = (
    "not, never, neither, nor, none, nothing, no longer, no part, cannot, can't, won't, isn't,"
    " aren't, wasn't, weren't, don't, doesn't, didn't, hasn't, haven't, formerly, previously,"
    " used to be, unlike, instead of, rather than"
).split(", ")
CONTRAST_WORDS = "but now except unless".split()
RETRACTIONS = "does not apply, doesn't apply, no longer applies, does not cover".split(
    ", "
)
