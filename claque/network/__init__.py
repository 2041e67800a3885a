"""Reply graph analysis and detection of coordinated accounts."""
