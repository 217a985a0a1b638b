"""Building blocks of the warehouse load: members, keys, facts and checks."""
