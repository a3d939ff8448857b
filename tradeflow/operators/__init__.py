"""Relational operators shared by the datasets: latest and first rows per key,
band joins on dates, measured broadcasts, global ordinals, previous rows within
a group, connected components and lineage cuts."""
