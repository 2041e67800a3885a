"""Keys for the sample datasets, each a sequence of 32 consecutive byte values.

These keys are public and provide no security. Only the dataset queries default to them; the jobs
and the CLI always require a user-supplied key.
"""

from claque.functions.fernet import FernetKey

OLD_KEY = FernetKey(bytes(range(0, 32)))
CURRENT_KEY = FernetKey(bytes(range(32, 64)))
NEXT_KEY = FernetKey(bytes(range(64, 96)))
PSEUDONYM_KEY = FernetKey(bytes(range(96, 128)))
