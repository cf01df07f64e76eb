"""Jobs on `net_outputs`, the raw output tensors of object detection and pose estimation models run on photos."""
