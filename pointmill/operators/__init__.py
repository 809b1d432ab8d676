"""Storage-agnostic `DataFrame -> DataFrame` transformations.

An argument named `inforce` is the output of `components.filter_inforce`. One named `components`
is an extract with rows of any status after `components.normalise`. Tables have multiset
semantics: every occurrence of a duplicate row counts.
"""
