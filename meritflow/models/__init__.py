"""Models trained on exam marks. A student's own outcome never leaks into their prediction."""
