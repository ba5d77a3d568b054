"""Models and other fitted artifacts: feature state, classifiers and cluster centres."""
