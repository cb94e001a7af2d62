"""Models trained on posts and their human ratings."""
