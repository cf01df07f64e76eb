"""Jobs on `video_frames`, decoded camera frames with face detection results."""
