"""What every job needs from its surroundings: a session, shared storage and scratch space."""
